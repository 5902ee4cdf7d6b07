WITH first_run AS (
    FROM all_events WHERE synced_at < '2024-03-18'
), taken AS (
    SELECT 1 AS run, * FROM first_run
    UNION ALL
    SELECT 2, * FROM all_events
    WHERE (SELECT max(time) FROM first_run) IS NULL
        OR user_id IN (SELECT user_id FROM all_events WHERE time > (SELECT max(time) FROM first_run))
), kept AS (
    FROM taken
    QUALIFY row_number() OVER (PARTITION BY run, user_id, event_id ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run, user_id, session_id ORDER BY time NULLS LAST, event_id) AS place
    FROM kept
)
SELECT event_id, user_id, session_id, event_table_name AS event_name, time AS event_time,
    place::INT AS session_event_sequence, coalesce(step, 0) AS funnel_position,
    event_table_name IN ('account_created', 'order_submitted') AS is_conversion
FROM numbered LEFT JOIN funnel USING (event_table_name)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run DESC, time DESC NULLS LAST, synced_at DESC) = 1
