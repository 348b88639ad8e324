-- Each order, oldest first, takes the first payment from its own time on that is still free.
-- uses: basket_events
WITH RECURSIVE orders AS (
    SELECT
        user_id, basket, acted_at AS ordered_at,
        row_number() OVER (PARTITION BY user_id, basket ORDER BY acted_at) AS place
    FROM basket_events
    WHERE kind = 'order'
),
payments AS (SELECT * FROM basket_events WHERE kind = 'pay'),
settled (user_id, basket, place, paid_at) AS (
    SELECT DISTINCT user_id, basket, 0::BIGINT, '-infinity'::TIMESTAMP FROM orders
    UNION ALL
    SELECT user_id, basket, orders.place, min(acted_at)
    FROM settled JOIN orders USING (user_id, basket) JOIN payments USING (user_id, basket)
    WHERE orders.place = settled.place + 1 AND acted_at >= ordered_at AND acted_at > paid_at
    GROUP BY user_id, basket, orders.place
)
SELECT
    user_id, basket, ordered_at, paid_at, date_diff('second', ordered_at, paid_at) AS wait_seconds
FROM orders LEFT JOIN settled USING (user_id, basket, place)
