SELECT event_id, user_id, session_id, event_table_name AS event_name, time AS event_time FROM latest_events
