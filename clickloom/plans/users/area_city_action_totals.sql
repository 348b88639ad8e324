-- uses: actions
SELECT
    ['city', 'area', 'total'][1 + grouping(area) + grouping(city_id)] AS level,
    area,
    city_id,
    count(*) AS action_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    count(DISTINCT user_id) AS user_count
FROM (
    SELECT coalesce(area, 'unknown') AS area, city_id, kind, user_id
    FROM actions LEFT JOIN city_info USING (city_id)
)
GROUP BY ROLLUP (area, city_id)
