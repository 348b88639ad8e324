-- uses: basket_events, order_payment_match
SELECT user_id, basket, acted_at AS paid_at FROM basket_events WHERE kind = 'pay'
EXCEPT
SELECT user_id, basket, paid_at FROM order_payment_match
