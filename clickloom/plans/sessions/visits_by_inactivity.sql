-- uses: timed_actions
WITH marked AS (
    SELECT *, epoch(acted_at - lag(acted_at) OVER (PARTITION BY user_id ORDER BY acted_at)) AS gap
    FROM timed_actions
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (gap IS NULL OR gap > 1800)
            OVER (PARTITION BY user_id ORDER BY acted_at) AS visit_number
    FROM marked
)
SELECT
    user_id,
    visit_number,
    min(acted_at) AS started_at,
    max(acted_at) AS ended_at,
    count(*) AS action_count,
    count(DISTINCT nullif(session_id, '')) AS session_count
FROM numbered
GROUP BY user_id, visit_number
