-- uses: ad_clicks
SELECT
    epoch_ms(step * 600000) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    ad_id,
    count(*) AS click_count
FROM (SELECT ad_id, millis // 600000 - unnest(range(6)) AS step FROM ad_clicks)
GROUP BY step, ad_id
