-- uses: category_mentions
WITH ranked AS (
    SELECT
        date_trunc('week', acted_at)::DATE AS week_start,
        category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count,
        row_number() OVER (
            PARTITION BY week_start
            ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
        )::INT AS week_rank
    FROM category_mentions
    WHERE acted_at IS NOT NULL
    GROUP BY week_start, category_id
)
SELECT now.*, earlier.week_rank AS previous_rank
FROM ranked now
LEFT JOIN ranked earlier
    ON earlier.category_id = now.category_id AND earlier.week_start = now.week_start - 7
