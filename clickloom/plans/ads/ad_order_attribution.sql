-- uses: ad_clicks, timed_actions
WITH credits AS (
    SELECT clicks.ad_id, count(*) AS orders, count(DISTINCT clicks.user_id) AS buyers
    FROM (SELECT user_id::VARCHAR AS buyer, acted_at FROM timed_actions WHERE kind = 'order')
    ASOF JOIN (
        SELECT user_id, click_time, arg_max(ad_id, record_id) AS ad_id FROM ad_clicks GROUP BY ALL
    ) clicks ON buyer = user_id AND acted_at >= click_time
    WHERE acted_at <= click_time + INTERVAL 24 HOUR
    GROUP BY clicks.ad_id
)
SELECT
    ad_id,
    count(*) AS click_count,
    coalesce(orders, 0) AS order_count,
    coalesce(buyers, 0) AS buyer_count
FROM ad_clicks LEFT JOIN credits USING (ad_id)
GROUP BY ad_id, orders, buyers
