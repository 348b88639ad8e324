-- uses: ad_guard_blacklist, ad_heavy_clicker_blacklist, ad_guard_counters, ad_daily_city_totals
SELECT 'blacklist' AS key, user_id AS field, NULL::BIGINT AS value FROM ad_guard_blacklist
UNION ALL
SELECT 'heavy_clickers', user_id, NULL FROM ad_heavy_clicker_blacklist
UNION ALL
SELECT 'date:user:ad:clickcount', counter_key, click_count FROM ad_guard_counters
UNION ALL
SELECT 'date:user:ad:clickcount', counter_key, click_count
FROM ad_click_counter ANTI JOIN ad_guard_counters USING (counter_key)
UNION ALL
SELECT 'date:area:city:ads', store_key, click_count FROM ad_daily_city_totals
