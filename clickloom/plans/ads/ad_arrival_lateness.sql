-- uses: ad_clicks
WITH delays AS (
    SELECT day, received_at::DATE AS received_day, epoch_us(received_at) // 1000 - millis AS delay
    FROM ad_clicks
)
SELECT
    received_day,
    count(*) AS click_count,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 5000) AS over_5s_count,
    count(*) FILTER (delay > 3600000) AS over_1h_count,
    count(*) FILTER (day < received_day) AS earlier_day_count,
    min(delay) FILTER (reached * 100 >= total * 50) AS p50_delay_ms,
    min(delay) FILTER (reached * 100 >= total * 99) AS p99_delay_ms
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY received_day ORDER BY delay) AS reached,
        count(*) OVER (PARTITION BY received_day) AS total
    FROM delays
)
GROUP BY received_day
