SELECT grain, date_trunc(grain, time)::DATE AS period_start, count(DISTINCT user_id) AS users,
    count(DISTINCT time::DATE)::INT AS active_days
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM all_events
    WHERE user_id IS NOT NULL AND time IS NOT NULL)
GROUP BY ALL
