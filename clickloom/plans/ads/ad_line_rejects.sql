SELECT
    record_id,
    make_timestamp(epoch_us(received_at)) AS received_at,
    value,
    CASE
        WHEN coalesce(value, '') = '' THEN 'empty'
        WHEN coalesce(string_split(value, ' ')[5], '') = '' THEN 'short'
        WHEN NOT regexp_full_match(string_split(value, ' ')[1], '[0-9]{1,13}') THEN 'bad_time'
    END AS reason
FROM ad_click_log
WHERE reason IS NOT NULL
