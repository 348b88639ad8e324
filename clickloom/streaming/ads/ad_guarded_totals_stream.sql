-- uses: admitted_clicks
SELECT day, area, city, ad_id, count(*) AS click_count FROM admitted_clicks GROUP BY ALL
