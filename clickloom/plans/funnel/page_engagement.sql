-- uses: session_actions
SELECT
    page_id,
    count(*) AS visit_count,
    count(*) FILTER (position = 1) AS entry_count,
    count(*) FILTER (dwell IS NULL) AS exit_count,
    count(*) FILTER (position = 1 AND dwell IS NULL) AS bounce_count,
    median(dwell) AS median_dwell_seconds
FROM (
    SELECT
        page_id,
        row_number() OVER session AS position,
        epoch(lead(acted_at) OVER session) - epoch(acted_at) AS dwell
    FROM session_actions
    WINDOW session AS (PARTITION BY session_id ORDER BY acted_at, page_id)
)
GROUP BY page_id
