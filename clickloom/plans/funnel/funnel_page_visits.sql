SELECT page_id, count(*) AS visit_count
FROM user_visit_action
WHERE action_time BETWEEN '2019-03-01' AND '2019-03-31' AND page_id BETWEEN 1 AND 7
GROUP BY page_id
