-- uses: category_mentions, conditions, top_categories_by_condition
SELECT condition_id, category_id, session_id, count(*) AS click_count
FROM (SELECT condition_id, category_id FROM top_categories_by_condition)
JOIN conditions USING (condition_id)
JOIN category_mentions USING (category_id)
WHERE kind = 'click'
    AND (since IS NULL OR action_time >= since)
    AND (until IS NULL OR action_time <= until)
GROUP BY condition_id, category_id, session_id
QUALIFY row_number() OVER (
    PARTITION BY condition_id, category_id ORDER BY click_count DESC, session_id NULLS FIRST
) <= 10
