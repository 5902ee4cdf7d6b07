SELECT event_id, e.user_id, event_table_name AS event_name, time AS event_time,
    md5(s.user_id || '-' || session_index) AS pageview_session_id, session_index,
    start_time AS session_start_time, end_time AS session_end_time
FROM clean_events e LEFT JOIN gap_sessions s ON s.user_id = e.user_id AND time BETWEEN start_time AND end_time
WHERE session_id IS NULL
