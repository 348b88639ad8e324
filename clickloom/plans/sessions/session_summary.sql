-- uses: session_actions
SELECT
    session_id,
    min(acted_at) AS started_at,
    max(acted_at) AS ended_at,
    date_diff('second', started_at, ended_at) AS duration_seconds,
    count(*) AS action_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    count(*) FILTER (kind = 'search') AS search_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT page_id) AS page_count,
    first(page_id ORDER BY acted_at, page_id) AS entry_page,
    last(page_id ORDER BY acted_at, page_id) AS exit_page
FROM session_actions
GROUP BY session_id
