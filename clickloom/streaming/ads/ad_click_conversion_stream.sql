-- uses: ad_clicks, timed_actions
SELECT
    day,
    ad_id,
    count(*) AS click_count,
    count(*) FILTER (acted_at <= click_time + INTERVAL 30 MINUTE) AS converted_count,
    converted_count / click_count AS conversion_rate
FROM ad_clicks
ASOF LEFT JOIN (SELECT user_id::VARCHAR AS buyer, acted_at FROM timed_actions WHERE kind = 'order')
    ON buyer = user_id AND click_time <= acted_at
GROUP BY day, ad_id
