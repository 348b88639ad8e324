-- How often a session's click on one product is followed by a click on another.
-- uses: session_actions
SELECT product_id, next_product_id, count(*) AS move_count
FROM (
    SELECT
        click_product_id AS product_id,
        lead(click_product_id) OVER (
            PARTITION BY session_id ORDER BY acted_at, click_product_id
        ) AS next_product_id
    FROM session_actions
    WHERE kind = 'click' AND click_product_id <> -1
)
WHERE product_id <> next_product_id
GROUP BY product_id, next_product_id
