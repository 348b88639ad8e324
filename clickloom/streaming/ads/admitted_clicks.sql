-- The clicks that the guard lets through.
-- uses: guard_ticks, ad_guard_blacklist
SELECT clicks.*
FROM guard_ticks clicks LEFT JOIN ad_guard_blacklist bans ON bans.user_id = clicks.user_id
WHERE bans.user_id IS NULL OR tick <= listed_at
