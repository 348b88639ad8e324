-- uses: category_daily_incremental
SELECT
    * RENAME (action_day AS day),
    row_number() OVER (
        PARTITION BY action_day
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS category_rank
FROM category_daily_incremental
QUALIFY category_rank <= 10
