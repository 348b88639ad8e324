WITH per_city AS (
    SELECT area, click_product_id AS product_id, city_id, city_name, count(*) AS clicks
    FROM user_visit_action JOIN city_info USING (city_id)
    WHERE click_category_id <> -1 AND click_product_id <> -1 AND area IS NOT NULL
    GROUP BY ALL
)
SELECT
    area,
    product_id,
    row_number() OVER (
        PARTITION BY area ORDER BY sum(clicks) DESC, product_id
    )::INT AS product_rank,
    product_name,
    sum(clicks)::BIGINT AS click_count,
    first(city_id ORDER BY clicks DESC, city_id) AS top_city_id,
    first(city_name ORDER BY clicks DESC, city_id) AS top_city_name,
    max(clicks) / click_count AS top_city_share
FROM per_city LEFT JOIN product_info USING (product_id)
GROUP BY area, product_id, product_name
QUALIFY product_rank <= 3
