SELECT event_id, user_id, session_id, event_table_name AS event_name, time AS event_time,
    row_number() OVER (PARTITION BY user_id, session_id ORDER BY time NULLS LAST, event_id)::INT
        AS session_event_sequence,
    coalesce(step, 0) AS funnel_position,
    event_table_name IN ('account_created', 'order_submitted') AS is_conversion
FROM latest_user_events LEFT JOIN funnel USING (event_table_name)
