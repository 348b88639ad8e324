-- uses: category_mentions
SELECT category_id, session_id, count(*) AS click_count
FROM category_mentions
WHERE kind = 'click'
GROUP BY category_id, session_id
