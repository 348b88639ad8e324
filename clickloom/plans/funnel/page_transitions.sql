WITH hops AS (
    SELECT
        page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page,
        count(*) OVER (PARTITION BY page_id) AS visit_count
    FROM user_visit_action
    WHERE action_time IS NOT NULL
)
SELECT
    from_page, to_page, count(*) AS hop_count, visit_count,
    hop_count / visit_count AS conversion_rate
FROM hops
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page, visit_count
