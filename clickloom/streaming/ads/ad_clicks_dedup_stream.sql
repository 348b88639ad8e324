-- uses: ad_clicks
SELECT * EXCLUDE (millis, day)
FROM ad_clicks
WHERE received_at <= click_time + INTERVAL 72 HOUR
QUALIFY row_number() OVER (
    PARTITION BY millis, area, city, user_id, ad_id ORDER BY received_at, record_id
) = 1
