WITH logs AS (
    SELECT 'sessions' AS fact, session_id AS id, session_id, user_id, time, synced_at FROM sessions
    UNION ALL BY NAME SELECT 'events' AS fact, event_id AS id, * FROM all_events
), marks AS (
    SELECT fact, max(time) FILTER (synced_at < '2024-03-18') AS mark FROM logs GROUP BY fact
), taken AS (
    SELECT 1 AS run, * FROM logs WHERE synced_at < '2024-03-18'
    UNION ALL
    SELECT 2, l.* FROM logs l JOIN marks USING (fact)
    WHERE mark IS NULL OR EXISTS (FROM all_events e WHERE e.user_id = l.user_id AND e.time > mark)
), kept AS (
    FROM taken QUALIFY row_number() OVER (PARTITION BY run, fact, id ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
), stored_events AS (
    SELECT after AS run, user_id, session_id, event_table_name
    FROM kept JOIN (VALUES (1), (2)) runs (after) ON fact = 'events' AND kept.run <= after
    QUALIFY kept.run = max(kept.run) OVER (PARTITION BY after, id)
), counts AS (
    SELECT run, user_id, session_id, count(*) FILTER (step = 1) AS funnel_position_1,
        count(*) FILTER (step = 2) AS funnel_position_2, count(*) FILTER (step = 3) AS funnel_position_3
    FROM stored_events JOIN funnel USING (event_table_name) GROUP BY ALL
)
SELECT session_id, user_id, time AS session_start_time,
    row_number() OVER (PARTITION BY run, user_id ORDER BY time NULLS LAST, session_id)::INT AS session_sequence_num,
    funnel_position_1, funnel_position_2, funnel_position_3, if(funnel_position_3 > 0, 1, 0) AS is_conversion
FROM kept LEFT JOIN counts USING (run, user_id, session_id)
WHERE fact = 'sessions'
QUALIFY run = max(run) OVER (PARTITION BY session_id)
