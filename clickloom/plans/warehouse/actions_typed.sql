-- uses: timed_actions
SELECT
    day AS action_day,
    CASE
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
        THEN try_cast(date AS DATE)
    END AS log_date,
    user_id,
    session_id,
    page_id,
    acted_at AS action_time,
    kind,
    search_keyword,
    nullif(click_category_id, -1) AS click_category_id,
    nullif(click_product_id, -1) AS click_product_id,
    [id FOR id IN string_split(order_category_ids, ',') IF id <> ''] AS order_category_ids,
    [id FOR id IN string_split(order_product_ids, ',') IF id <> ''] AS order_product_ids,
    [id FOR id IN string_split(pay_category_ids, ',') IF id <> ''] AS pay_category_ids,
    [id FOR id IN string_split(pay_product_ids, ',') IF id <> ''] AS pay_product_ids,
    city_id
FROM timed_actions
