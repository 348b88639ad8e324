-- uses: actions
WITH mentions AS (
    SELECT kind, unnest(CASE
        WHEN kind = 'click' AND click_product_id <> -1 THEN [click_product_id::VARCHAR]
        WHEN kind = 'order' THEN string_split(order_product_ids, ',')
        WHEN kind = 'pay' THEN string_split(pay_product_ids, ',')
    END) AS product_id
    FROM actions
),
listed AS (SELECT product_id::VARCHAR AS product_id, extend_info FROM product_info)
SELECT
    product_id,
    count(listed.product_id) > 0 AS in_catalog,
    extend_info,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM listed FULL JOIN mentions USING (product_id)
WHERE product_id <> ''
GROUP BY product_id, extend_info
