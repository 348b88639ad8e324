-- uses: timed_actions
WITH favourites AS (
    SELECT user_id, click_category_id AS top_category_id
    FROM timed_actions
    WHERE kind = 'click'
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
),
profiles AS (
    SELECT
        user_id,
        count(user_info.user_id) > 0 AS registered,
        count(acted_at) AS action_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count,
        count(DISTINCT nullif(session_id, '')) AS session_count,
        count(DISTINCT day) AS active_days,
        max(acted_at) AS last_action_at
    FROM user_info FULL JOIN timed_actions USING (user_id)
    GROUP BY user_id
)
SELECT *, (rank() OVER (ORDER BY action_count) - 1) / count(*) OVER () AS activity_percentile
FROM profiles LEFT JOIN favourites USING (user_id)
