-- March's conversion rates along pages 1 to 7, without the task id.
WITH hops AS (
    SELECT
        page_id,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next
    FROM user_visit_action
    WHERE action_time BETWEEN '2019-03-01' AND '2019-03-31'
)
SELECT
    page_id || '-' || (page_id + 1) AS page_flow,
    count(*) FILTER (next = page_id + 1) / count(*) AS conversion_rate
FROM hops
WHERE page_id BETWEEN 1 AND 6
GROUP BY page_id
HAVING conversion_rate > 0
