-- uses: conditions
WITH funnels AS (
    SELECT *, [try_cast(item AS BIGINT) FOR item IN string_split(flow, ',')] AS pages
    FROM conditions
    WHERE regexp_full_match(flow, ' *-?[0-9]+ *(, *-?[0-9]+ *)*')
),
pairs AS (
    SELECT DISTINCT condition_id, unnest(pages[:-2]) AS page_id, unnest(pages[2:]) AS wanted
    FROM funnels
),
hops AS (
    SELECT
        condition_id,
        page_id,
        lead(page_id) OVER (
            PARTITION BY condition_id, session_id ORDER BY action_time NULLS FIRST, page_id
        ) AS next
    FROM user_visit_action
    JOIN funnels
        ON (since IS NULL OR action_time >= since) AND (until IS NULL OR action_time <= until)
)
SELECT
    condition_id,
    page_id || '-' || wanted AS page_flow,
    count(*) FILTER (next = wanted) AS hop_count,
    count(*) AS visit_count,
    hop_count / visit_count AS conversion_rate
FROM hops JOIN pairs USING (condition_id, page_id)
GROUP BY condition_id, page_id, wanted
HAVING hop_count > 0
