-- uses: actions
WITH items AS MATERIALIZED (
    SELECT DISTINCT *
    FROM (
        SELECT basket, unnest(string_split(order_product_ids, ',')) AS product
        FROM (SELECT row_number() OVER () AS basket, * FROM actions WHERE kind = 'order')
    )
    WHERE product <> ''
),
sized AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM items)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS pair_count,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM sized a JOIN sized b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.baskets, b.baskets
HAVING pair_count >= 3
