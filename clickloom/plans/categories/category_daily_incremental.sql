-- uses: category_mentions
SELECT
    acted_at::DATE AS action_day,
    category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM category_mentions
WHERE acted_at IS NOT NULL
GROUP BY action_day, category_id
