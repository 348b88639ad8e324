-- uses: admitted_clicks
SELECT day, user_id, ad_id, counter_key, opening + count(*) AS click_count
FROM admitted_clicks
GROUP BY day, user_id, ad_id, counter_key, opening
