WITH stored AS (
    SELECT 'events' AS fact, time, user_id, event_table_name IN ('account_created', 'order_submitted') AS is_flagged
    FROM latest_user_events
    UNION ALL
    SELECT 'pageviews', time, user_id, user_id IS NOT NULL AND time IS NOT NULL AND coalesce(
        epoch(date_trunc('second', time))
        - lag(epoch(date_trunc('second', time))) OVER (PARTITION BY user_id ORDER BY time NULLS LAST, event_id) > 1800,
        true)
    FROM latest_pageviews
    UNION ALL
    SELECT 'sessions', time, user_id, EXISTS (
        FROM latest_user_events e
        WHERE e.user_id = s.user_id AND e.session_id = s.session_id AND event_table_name = 'order_submitted')
    FROM latest_sessions s
)
SELECT fact, time::DATE AS day, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (is_flagged) AS flagged
FROM stored GROUP BY ALL
