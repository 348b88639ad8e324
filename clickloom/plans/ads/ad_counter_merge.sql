-- uses: ad_clicks
SELECT
    counter_key,
    coalesce(click_count, 0) + coalesce(added, 0) AS click_count,
    CASE
        WHEN ad_click_counter.click_count IS NULL THEN 'inserted'
        WHEN added IS NULL THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM ad_click_counter
FULL JOIN (
    SELECT concat_ws('_', day, user_id, ad_id) AS counter_key, count(*) AS added
    FROM ad_clicks
    GROUP BY counter_key
) USING (counter_key)
