SELECT date_trunc('week', start_time)::DATE AS week, list(duration ORDER BY duration) AS durations
FROM gap_sessions GROUP BY ALL
