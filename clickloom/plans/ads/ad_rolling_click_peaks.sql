-- uses: ad_clicks
SELECT
    user_id,
    ad_id,
    max(rolling) AS peak_24h,
    first(click_time ORDER BY rolling DESC, millis) AS peak_end,
    max(daily) AS peak_daily,
    peak_daily < 100 AS missed_by_daily_rule
FROM (
    SELECT
        *,
        count(*) OVER (
            PARTITION BY user_id, ad_id ORDER BY millis RANGE 86399999 PRECEDING
        ) AS rolling,
        count(*) OVER (PARTITION BY user_id, ad_id, day) AS daily
    FROM ad_clicks
)
GROUP BY user_id, ad_id
HAVING peak_24h >= 100
