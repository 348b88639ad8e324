-- Clicks with their five-second tick of arrival and the opening value of their counter.
-- uses: ad_clicks
SELECT
    clicks.*,
    epoch_ms(epoch_us(received_at) // 5000000 * 5000) AS tick,
    coalesce(click_count, 0) AS opening
FROM (SELECT *, concat_ws('_', day, user_id, ad_id) AS counter_key FROM ad_clicks) clicks
LEFT JOIN ad_click_counter USING (counter_key)
