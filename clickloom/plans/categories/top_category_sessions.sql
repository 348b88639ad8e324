-- The ten busiest sessions of each of March's hottest categories, without the task id.
-- uses: category_mentions, top_categories
SELECT category_id, session_id, count(*) AS click_count
FROM category_mentions
WHERE kind = 'click'
    AND action_time BETWEEN '2019-03-01' AND '2019-03-31'
    AND category_id IN (SELECT category_id FROM top_categories)
GROUP BY category_id, session_id
QUALIFY row_number() OVER (
    PARTITION BY category_id ORDER BY click_count DESC, session_id NULLS FIRST
) <= 10
