-- uses: ad_clicks
SELECT
    day, area, city, ad_id,
    count(*) FILTER (received_at < day + INTERVAL 26 HOUR) AS click_count,
    count(*) - click_count AS late_count
FROM ad_clicks
GROUP BY day, area, city, ad_id
