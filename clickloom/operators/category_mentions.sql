-- One row per category that a click, an order or a payment names.
-- uses: actions
SELECT *
FROM (
    SELECT *, unnest(CASE kind
        WHEN 'click' THEN [click_category_id::VARCHAR]
        WHEN 'order' THEN string_split(order_category_ids, ',')
        WHEN 'pay' THEN string_split(pay_category_ids, ',')
    END) AS category_id
    FROM actions
)
WHERE category_id <> ''
