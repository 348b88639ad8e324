-- uses: category_mentions
SELECT
    age_band,
    gender,
    category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (
        PARTITION BY age_band, gender
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS category_rank
FROM (
    SELECT
        CASE WHEN age BETWEEN 1 AND 119 THEN age // 10 * 10 ELSE -1 END AS age_band,
        coalesce(gender, 'unknown') AS gender,
        category_id,
        kind
    FROM category_mentions LEFT JOIN user_info USING (user_id)
)
GROUP BY age_band, gender, category_id
QUALIFY category_rank <= 10
