-- uses: searches, session_actions
SELECT
    keyword,
    count(*) AS search_count,
    count(DISTINCT searches.user_id) AS user_count,
    count(*) FILTER (clicks.acted_at <= searches.acted_at + INTERVAL 60 SECOND) AS success_count,
    success_count / search_count AS success_rate
FROM searches
ASOF LEFT JOIN (SELECT * FROM session_actions WHERE kind = 'click') clicks
    ON clicks.session_id = searches.session_id AND searches.acted_at < clicks.acted_at
WHERE searches.session_id <> '' AND searches.acted_at IS NOT NULL
GROUP BY keyword
