WITH audiences AS (
    SELECT click_product_id AS product, session_id, count(*) OVER (PARTITION BY product) AS size
    FROM user_visit_action
    WHERE click_category_id <> -1 AND click_product_id <> -1 AND session_id <> ''
    GROUP BY product, session_id
    QUALIFY size >= 10
)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS shared_sessions,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.session_id = b.session_id AND a.product < b.product
GROUP BY a.product, b.product, a.size, b.size
HAVING similarity >= 0.2
