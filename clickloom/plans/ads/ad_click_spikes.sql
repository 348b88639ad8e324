-- uses: ad_clicks
WITH days AS (
    SELECT day, ad_id, sum(clicks)::BIGINT AS clicks, max(clicks) AS top_user
    FROM (SELECT day, ad_id, count(*) AS clicks FROM ad_clicks GROUP BY day, user_id, ad_id)
    GROUP BY day, ad_id
)
SELECT
    today.day,
    today.ad_id,
    today.clicks AS click_count,
    coalesce(sum(earlier.clicks), 0) / 7 AS baseline,
    today.top_user / today.clicks AS top_user_share
FROM days today
LEFT JOIN days earlier
    ON earlier.ad_id = today.ad_id AND earlier.day BETWEEN today.day - 7 AND today.day - 1
WHERE today.day > (SELECT make_timestamp(epoch_us(min(received_at)))::DATE + 7 FROM ad_click_log)
GROUP BY today.day, today.ad_id, today.clicks, today.top_user
HAVING click_count >= 20 AND click_count > 3 * baseline
