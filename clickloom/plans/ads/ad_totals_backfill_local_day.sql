-- uses: ad_clicks
SELECT
    timezone('Asia/Shanghai', timezone('UTC', click_time))::DATE AS day,
    area,
    city,
    ad_id,
    count(*) AS click_count
FROM ad_clicks
GROUP BY ALL
