-- uses: actions
UNPIVOT (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (acted_at IS NULL) AS bad_time,
        count(*) FILTER (
            acted_at IS NOT NULL AND date IS DISTINCT FROM left(action_time, 10)
        ) AS date_mismatch,
        count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
        count(*) FILTER (
            (click_category_id <> -1)::INT + (order_category_ids IS NOT NULL)::INT
                + (pay_category_ids IS NOT NULL)::INT >= 2
        ) AS mixed_kinds,
        count(*) FILTER (
            NOT regexp_full_match(order_category_ids, '[0-9]+(,[0-9]+)*')
            OR NOT regexp_full_match(order_product_ids, '[0-9]+(,[0-9]+)*')
            OR NOT regexp_full_match(pay_category_ids, '[0-9]+(,[0-9]+)*')
            OR NOT regexp_full_match(pay_product_ids, '[0-9]+(,[0-9]+)*')
        ) AS bad_list,
        count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
        count(*) FILTER (city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city,
        count(*) FILTER (
            click_product_id <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info)
        ) AS unknown_product,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_visit_action)) AS repeated_row
    FROM actions
)
ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE failed_rows
