WITH copies AS (
    SELECT 'events' AS fact, event_id AS row_id, user_id, session_id, time, synced_at, event_table_name FROM all_events
    UNION ALL SELECT 'pageviews', event_id, user_id, session_id, time, synced_at, NULL FROM pageviews
    UNION ALL SELECT 'sessions', session_id, user_id, session_id, time, synced_at, NULL FROM sessions
), kept AS (
    FROM (SELECT c.* REPLACE (coalesce(to_user_id, user_id) AS user_id)
          FROM copies c LEFT JOIN successors ON from_user_id = user_id)
    QUALIFY row_number() OVER (
        PARTITION BY fact, row_id, if(fact = 'events', user_id, NULL) ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
), paused AS (
    SELECT *, epoch(date_trunc('second', time))::BIGINT AS tick,
        tick - lag(tick) OVER (PARTITION BY user_id ORDER BY time, row_id) AS pause
    FROM kept WHERE fact = 'pageviews' AND user_id IS NOT NULL AND time IS NOT NULL
), placed AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY time, row_id) AS session_index
    FROM paused
)
SELECT fact, row_id, user_id,
    row_number() OVER (PARTITION BY user_id, session_index ORDER BY time, row_id)::INT AS sequence_num,
    session_index, NULL::BIGINT AS order_count
FROM placed
UNION ALL
SELECT fact, row_id, user_id, NULL, NULL, NULL FROM kept WHERE fact = 'pageviews' AND (user_id IS NULL OR time IS NULL)
UNION ALL
SELECT fact, row_id, user_id,
    row_number() OVER (PARTITION BY user_id, session_id ORDER BY time NULLS LAST, row_id)::INT, NULL, NULL
FROM kept WHERE fact = 'events'
UNION ALL
SELECT fact, row_id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY time NULLS LAST, row_id)::INT, NULL,
    (SELECT count(*) FROM kept e
     WHERE e.event_table_name = 'order_submitted' AND e.user_id = s.user_id AND e.session_id = s.session_id)
FROM kept s WHERE fact = 'sessions'
