WITH members AS (
    SELECT user_id, date_trunc('week', joindate)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM users WHERE joindate IS NOT NULL
)
SELECT cohort_week, ((date_trunc('week', time)::DATE - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM members JOIN clean_sessions USING (user_id) WHERE time >= cohort_week GROUP BY 1, 2, 3
