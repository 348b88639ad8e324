-- uses: ad_user_daily_counts
SELECT user_id, user_id NOT IN (SELECT user_id FROM ad_blacklist) AS newly_listed
FROM (
    SELECT user_id FROM ad_blacklist
    UNION
    SELECT user_id FROM ad_user_daily_counts WHERE click_count > 50
)
