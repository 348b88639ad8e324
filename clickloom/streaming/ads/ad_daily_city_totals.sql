-- uses: ad_clicks
SELECT
    day, area, city, ad_id,
    concat_ws('_', day, area, city, ad_id) AS store_key,
    count(*) AS click_count
FROM ad_clicks
GROUP BY day, area, city, ad_id
