-- uses: timed_actions
WITH seen AS (
    SELECT DISTINCT user_id, day AS seen_on, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM timed_actions
)
SELECT
    day,
    count(DISTINCT user_id) FILTER (seen_on = day) AS active_users,
    count(DISTINCT user_id) FILTER (first_day = day) AS new_users,
    count(DISTINCT user_id) FILTER (seen_on >= day - 6) AS active_users_7d,
    count(DISTINCT user_id) AS active_users_30d
FROM (SELECT DISTINCT day FROM timed_actions) JOIN seen ON seen_on BETWEEN day - 29 AND day
GROUP BY day
