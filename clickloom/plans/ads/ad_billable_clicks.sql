-- uses: ad_clicks, banned_users
SELECT
    day,
    ad_id,
    count(*) AS click_count,
    count(*) FILTER (banned) AS banned_count,
    count(DISTINCT (millis, area, city, user_id)) FILTER (NOT banned) AS billable_count,
    click_count - banned_count - billable_count AS duplicate_count
FROM (SELECT *, user_id IN (SELECT user_id FROM banned_users) AS banned FROM ad_clicks)
GROUP BY day, ad_id
