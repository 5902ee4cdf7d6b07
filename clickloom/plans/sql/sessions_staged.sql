SELECT * EXCLUDE (synced_at) RENAME (time AS session_start_time, library AS session_source, device AS device_model),
    row_number() OVER (PARTITION BY user_id ORDER BY time NULLS LAST, session_id)::INT AS session_sequence_num
FROM latest_sessions
