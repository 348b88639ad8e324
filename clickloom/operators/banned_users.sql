-- Users who are listed or have 100 clicks on one ad in one day.
-- uses: ad_clicks
SELECT user_id FROM ad_blacklist
UNION
SELECT user_id FROM ad_clicks GROUP BY day, user_id, ad_id HAVING count(*) >= 100
