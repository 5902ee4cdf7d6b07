WITH first_run AS (
    FROM all_events WHERE synced_at < '2024-03-18'
), taken AS (
    SELECT 1 AS run, * FROM first_run
    UNION ALL
    SELECT 2, * FROM all_events
    WHERE (SELECT max(time) FROM first_run) IS NULL
        OR user_id IN (SELECT user_id FROM all_events WHERE time > (SELECT max(time) FROM first_run))
), stored AS (
    FROM taken
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY run DESC, time DESC NULLS LAST, synced_at DESC) = 1
)
SELECT r.event_id, if(s.event_id IS NULL, 'missing', 'stale') AS drift,
    s.user_id AS stored_user_id, s.time AS stored_time, r.user_id AS rebuilt_user_id, r.time AS rebuilt_time
FROM latest_events r LEFT JOIN stored s ON s.event_id = r.event_id
WHERE s.event_id IS NULL OR s.user_id IS DISTINCT FROM r.user_id OR s.time IS DISTINCT FROM r.time
