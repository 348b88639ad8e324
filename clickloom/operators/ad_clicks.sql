-- The readable lines of the ad-click log. Times are UTC.
SELECT *, epoch_ms(millis) AS click_time, epoch_ms(millis)::DATE AS day
FROM (
    SELECT
        record_id,
        make_timestamp(epoch_us(received_at)) AS received_at,
        CASE WHEN regexp_full_match(fields[1], '[0-9]{1,13}') THEN fields[1]::BIGINT END AS millis,
        fields[2] AS area,
        fields[3] AS city,
        fields[4] AS user_id,
        fields[5] AS ad_id
    FROM (SELECT *, string_split(value, ' ') AS fields FROM ad_click_log)
)
WHERE millis IS NOT NULL AND ad_id <> ''
