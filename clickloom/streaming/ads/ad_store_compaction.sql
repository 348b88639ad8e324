-- uses: ad_clicks
SELECT
    if(received_at < '2019-04-07', 'snapshot', strftime(received_at, '%Y-%m-%d %H')) AS segment,
    day, user_id, ad_id,
    count(*) AS click_count
FROM ad_clicks
GROUP BY ALL
