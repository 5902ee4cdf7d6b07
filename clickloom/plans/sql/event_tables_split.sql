SELECT event_table_name AS event_name, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
    count(*) - count(session_id) AS sessionless, min(time) AS first_time, max(time) AS last_time
FROM latest_events GROUP BY ALL
