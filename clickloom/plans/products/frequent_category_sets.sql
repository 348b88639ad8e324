-- uses: actions
WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT *
    FROM (
        SELECT basket, unnest(string_split(order_category_ids, ',')) AS category
        FROM (SELECT row_number() OVER () AS basket, * FROM actions WHERE kind = 'order')
    )
    WHERE category <> ''
),
subsets (basket, categories, highest, set_size) AS (
    SELECT basket, category, category, 1 FROM items
    UNION ALL
    SELECT basket, categories || ',' || category, category, set_size + 1
    FROM subsets JOIN items USING (basket)
    WHERE category > highest AND set_size < 4
)
SELECT
    categories,
    set_size,
    count(*) AS order_count,
    count(*) / (SELECT count(DISTINCT basket) FROM items) AS support
FROM subsets
WHERE set_size > 1
GROUP BY categories, set_size
HAVING order_count >= 5 AND order_count * 500 >= (SELECT count(DISTINCT basket) FROM items)
