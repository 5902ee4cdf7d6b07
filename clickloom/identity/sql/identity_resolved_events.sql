SELECT event_id, coalesce(to_user_id, e.user_id) AS user_id, e.user_id AS source_user_id, session_id,
    event_table_name AS event_name, time AS event_time, to_user_id IS NOT NULL AS migrated
FROM latest_events e LEFT JOIN successors ON from_user_id = e.user_id
