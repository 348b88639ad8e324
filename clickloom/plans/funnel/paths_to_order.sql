-- uses: session_actions
WITH paths AS (
    SELECT
        session_id,
        kind,
        row_number() OVER session AS position,
        concat_ws(
            '-', lag(page_id, 3) OVER session, lag(page_id, 2) OVER session,
            lag(page_id) OVER session, page_id
        ) AS path
    FROM session_actions
    WINDOW session AS (PARTITION BY session_id ORDER BY acted_at, page_id, kind = 'order')
)
SELECT
    path,
    row_number() OVER (ORDER BY count(*) DESC, path)::INT AS path_rank,
    count(*) AS session_count,
    count(*) / sum(count(*)) OVER () AS session_share
FROM (SELECT arg_min(path, position) AS path FROM paths WHERE kind = 'order' GROUP BY session_id)
GROUP BY path
QUALIFY path_rank <= 100
