-- The ten hottest categories of March, without the task id.
-- uses: category_mentions
SELECT
    category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM category_mentions
WHERE action_time BETWEEN '2019-03-01' AND '2019-03-31'
GROUP BY category_id
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
LIMIT 10
