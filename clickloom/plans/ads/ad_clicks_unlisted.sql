-- uses: ad_clicks
SELECT * EXCLUDE (millis) FROM ad_clicks WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
