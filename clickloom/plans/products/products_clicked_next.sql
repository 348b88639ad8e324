-- uses: product_moves
SELECT
    *,
    row_number() OVER (
        PARTITION BY product_id ORDER BY move_count DESC, next_product_id
    )::INT AS next_rank,
    move_count / sum(move_count) OVER (PARTITION BY product_id) AS move_share
FROM product_moves
QUALIFY next_rank <= 5
