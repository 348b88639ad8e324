-- uses: session_actions
WITH RECURSIVE visits AS (
    SELECT
        session_id,
        page_id,
        row_number() OVER (PARTITION BY session_id ORDER BY acted_at, page_id) AS position
    FROM session_actions
),
reached (session_id, step, position) AS (
    SELECT session_id, 1, min(position) FROM visits WHERE page_id = 1 GROUP BY session_id
    UNION ALL
    SELECT session_id, step + 1, min(visits.position)
    FROM reached JOIN visits USING (session_id)
    WHERE step < 7 AND page_id = step + 1 AND visits.position > reached.position
    GROUP BY session_id, step
)
SELECT
    step::INT AS step,
    step AS page_id,
    count(session_id) AS session_count,
    session_count / nullif(lag(session_count) OVER (ORDER BY step), 0) AS step_rate
FROM range(1, 8) steps (step) LEFT JOIN reached USING (step)
GROUP BY step
