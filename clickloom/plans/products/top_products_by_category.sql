WITH counts AS (
    SELECT
        click_category_id AS category_id,
        click_product_id AS product_id,
        count(*) AS click_count,
        count(DISTINCT user_id) AS user_count
    FROM user_visit_action
    WHERE click_category_id <> -1 AND click_product_id <> -1
    GROUP BY ALL
)
SELECT
    counts.*,
    product_name,
    row_number() OVER (
        PARTITION BY category_id ORDER BY click_count DESC, product_id
    )::INT AS product_rank,
    click_count / sum(click_count) OVER (PARTITION BY category_id) AS click_share
FROM counts LEFT JOIN product_info USING (product_id)
QUALIFY product_rank <= 10
