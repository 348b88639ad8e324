-- uses: ad_clicks
SELECT day, user_id, ad_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL
