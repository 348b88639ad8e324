WITH RECURSIVE logins AS (
    SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE session_id <> ''
),
links AS (
    SELECT DISTINCT one.user_id, other.user_id AS linked
    FROM logins one JOIN logins other USING (session_id)
    WHERE one.user_id <> other.user_id
),
reach (user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id < min(linked)
    UNION
    SELECT linked, origin FROM reach JOIN links USING (user_id) WHERE linked > origin
),
members AS (
    SELECT
        user_id,
        min(origin) AS group_id,
        user_id::VARCHAR IN (SELECT user_id FROM ad_blacklist) AS listed
    FROM reach
    GROUP BY user_id
)
SELECT
    user_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    listed,
    count(*) FILTER (listed) OVER (PARTITION BY group_id) AS listed_count
FROM members
