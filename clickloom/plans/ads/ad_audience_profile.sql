-- uses: ad_clicks
WITH clicks AS (
    SELECT ad_id, ad_clicks.user_id, coalesce(professional, 'unknown') AS profession
    FROM ad_clicks LEFT JOIN user_info ON user_info.user_id::VARCHAR = ad_clicks.user_id
),
ads AS (SELECT ad_id, count(DISTINCT user_id) AS ad_users FROM clicks GROUP BY ad_id),
professions AS (
    SELECT
        profession,
        count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM clicks) AS usual_share
    FROM clicks
    GROUP BY profession
)
SELECT
    ad_id,
    profession,
    count(*) AS click_count,
    count(DISTINCT user_id) AS user_count,
    user_count / ad_users AS user_share,
    user_share / usual_share AS affinity
FROM clicks JOIN ads USING (ad_id) JOIN professions USING (profession)
GROUP BY ad_id, profession, ad_users, usual_share
