-- uses: guard_ticks
SELECT user_id, NULL::TIMESTAMP AS listed_at FROM ad_blacklist
UNION ALL
SELECT user_id, min(tick)
FROM (
    SELECT user_id, tick
    FROM guard_ticks
    QUALIFY opening + count(*) OVER (PARTITION BY day, user_id, ad_id ORDER BY tick) >= 100
)
WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
GROUP BY user_id
