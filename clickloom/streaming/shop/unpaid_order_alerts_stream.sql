-- uses: basket_events, timed_actions
SELECT user_id, basket, acted_at AS ordered_at
FROM basket_events orders
WHERE kind = 'order'
    AND acted_at + INTERVAL 30 MINUTE < (SELECT max(acted_at) FROM timed_actions)
    AND NOT EXISTS (
        SELECT *
        FROM basket_events payments
        WHERE payments.kind = 'pay'
            AND payments.user_id = orders.user_id
            AND payments.basket = orders.basket
            AND payments.acted_at BETWEEN orders.acted_at AND orders.acted_at + INTERVAL 30 MINUTE
    )
