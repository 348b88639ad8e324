-- uses: timed_actions
WITH cohorts AS (
    SELECT
        user_id,
        date_trunc('week', min(day))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM timed_actions
    GROUP BY user_id
)
SELECT
    cohort_week,
    ((day - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT user_id) AS active_users,
    cohort_size,
    active_users / cohort_size AS retention
FROM timed_actions JOIN cohorts USING (user_id)
GROUP BY cohort_week, week_offset, cohort_size
