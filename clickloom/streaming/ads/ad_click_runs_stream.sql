-- uses: ad_clicks
WITH marked AS (
    SELECT *, millis - lag(millis) OVER (PARTITION BY user_id ORDER BY millis) AS gap FROM ad_clicks
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY user_id ORDER BY millis) AS run
    FROM marked
)
SELECT
    user_id,
    min(click_time) AS first_click_at,
    max(click_time) AS last_click_at,
    count(*) AS click_count,
    count(DISTINCT ad_id) AS ad_count
FROM numbered
GROUP BY user_id, run
HAVING click_count >= 20
