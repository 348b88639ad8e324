-- uses: category_mentions, conditions
SELECT
    condition_id,
    category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    row_number() OVER (
        PARTITION BY condition_id
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS category_rank
FROM category_mentions
JOIN conditions
    ON (since IS NULL OR action_time >= since) AND (until IS NULL OR action_time <= until)
GROUP BY condition_id, category_id
QUALIFY category_rank <= 10
