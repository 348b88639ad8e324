-- uses: category_mentions, banned_users
SELECT
    category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM category_mentions
WHERE user_id::VARCHAR NOT IN (SELECT user_id FROM banned_users)
GROUP BY category_id
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
LIMIT 10
