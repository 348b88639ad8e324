-- uses: ad_clicks
SELECT * EXCLUDE (millis) FROM ad_clicks
