SELECT start_time::DATE AS day, count(*) AS session_count, sum(size)::BIGINT AS pageview_count,
    avg(duration) AS avg_duration_seconds, max(duration) AS max_duration_seconds
FROM gap_sessions GROUP BY ALL
