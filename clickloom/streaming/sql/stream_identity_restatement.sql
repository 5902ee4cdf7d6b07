SELECT session_id, s.user_id AS source_user_id, coalesce(to_user_id, s.user_id) AS user_id, time AS session_start_time,
    row_number() OVER (PARTITION BY coalesce(to_user_id, s.user_id) ORDER BY time, session_id)::INT
        AS session_sequence_num
FROM clean_sessions s LEFT JOIN successors ON from_user_id = s.user_id
