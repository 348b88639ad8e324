-- uses: ad_clicks
SELECT
    user_id,
    count(*) FILTER (jumped) AS jump_count,
    count(*) AS click_count,
    count(DISTINCT area) AS area_count,
    user_id IN (SELECT user_id FROM ad_blacklist) AS already_listed
FROM (
    SELECT *, area <> lag(area) OVER own AND millis - lag(millis) OVER own <= 60000 AS jumped
    FROM ad_clicks
    WHERE area NOT IN ('', 'null')
    WINDOW own AS (PARTITION BY user_id ORDER BY millis, record_id)
)
GROUP BY user_id
HAVING jump_count >= 3
