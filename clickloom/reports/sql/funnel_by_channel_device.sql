SELECT channel, device_type, count(DISTINCT session_id) AS session_count,
    count(DISTINCT session_id) FILTER (step = 1) AS step_1_sessions,
    count(DISTINCT session_id) FILTER (step = 2) AS step_2_sessions,
    count(DISTINCT session_id) FILTER (step = 3) AS step_3_sessions
FROM clean_sessions LEFT JOIN step_events USING (user_id, session_id) GROUP BY ALL
