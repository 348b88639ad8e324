-- Distinct timed orders and payments with their product lists.
-- uses: timed_actions
SELECT DISTINCT
    kind, user_id, if(kind = 'order', order_product_ids, pay_product_ids) AS basket, acted_at
FROM timed_actions
WHERE kind IN ('order', 'pay') AND basket <> ''
