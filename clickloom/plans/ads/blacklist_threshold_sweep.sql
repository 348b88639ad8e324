-- uses: ad_clicks, actions
WITH users AS (
    SELECT
        max(clicks) AS peak,
        sum(clicks) AS clicks,
        user_id IN (SELECT user_id::VARCHAR FROM actions WHERE kind = 'pay') AS pays
    FROM (SELECT user_id, count(*) AS clicks FROM ad_clicks GROUP BY day, user_id, ad_id)
    GROUP BY user_id
)
SELECT
    threshold,
    count(peak) AS user_count,
    coalesce(sum(clicks), 0)::BIGINT AS click_count,
    count(*) FILTER (pays) AS paying_users
FROM unnest([10, 20, 51, 100, 200, 500]) thresholds (threshold) LEFT JOIN users ON peak >= threshold
GROUP BY threshold
