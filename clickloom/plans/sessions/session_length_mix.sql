-- uses: session_summary
WITH measured AS (
    SELECT
        'seconds' AS measure, duration_seconds AS value, order_count,
        [0, 10, 30, 60, 180, 600, 1800] AS starts
    FROM session_summary
    UNION ALL
    SELECT 'actions', action_count, order_count, [1, 2, 4, 7, 10, 30, 60] FROM session_summary
)
SELECT
    measure,
    list_max([start FOR start IN starts IF start <= value]) AS band_start,
    count(*) AS session_count,
    count(*) / (SELECT count(*) FROM session_summary) AS session_share,
    count(*) FILTER (order_count > 0) AS ordering_sessions
FROM measured
GROUP BY measure, band_start
