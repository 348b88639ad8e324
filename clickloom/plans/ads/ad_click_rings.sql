-- uses: ad_clicks
WITH RECURSIVE moments AS (
    SELECT DISTINCT user_id, ad_id, millis // 1000 AS second FROM ad_clicks WHERE user_id <> '1'
),
links AS (
    SELECT one.user_id, other.user_id AS linked
    FROM moments one JOIN moments other USING (ad_id, second)
    WHERE one.user_id <> other.user_id
    GROUP BY ALL
    HAVING count(DISTINCT ad_id) >= 3
),
reach (user_id, origin) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT linked, origin FROM reach JOIN links USING (user_id) WHERE linked > origin
)
SELECT user_id, link_count, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size
FROM (SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS link_count FROM links GROUP BY user_id) USING (user_id)
