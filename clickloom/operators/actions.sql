-- The action log with each row's kind, and its time if that is usable.
SELECT
    *,
    CASE
        WHEN click_category_id <> -1 THEN 'click'
        WHEN order_category_ids IS NOT NULL THEN 'order'
        WHEN pay_category_ids IS NOT NULL THEN 'pay'
        WHEN search_keyword IS NOT NULL THEN 'search'
        ELSE 'view'
    END AS kind,
    CASE
        WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND action_time NOT LIKE '0000%'
        THEN try_cast(action_time AS TIMESTAMP)
    END AS acted_at
FROM user_visit_action
