WITH copies AS (
    SELECT 'events' AS fact, event_id AS id, user_id, session_id, time, synced_at FROM all_events
    UNION ALL SELECT 'pageviews', event_id, user_id, session_id, time, synced_at FROM pageviews
    UNION ALL SELECT 'sessions', session_id, user_id, session_id, time, synced_at FROM sessions
), marks AS (
    SELECT fact, max(time) FILTER (synced_at < '2024-03-18') AS mark
    FROM (VALUES ('events'), ('pageviews'), ('sessions')) facts (fact) LEFT JOIN copies USING (fact) GROUP BY fact
), taken AS (
    SELECT 1 AS run, * FROM copies WHERE synced_at < '2024-03-18'
    UNION ALL
    SELECT 2, c.* FROM copies c JOIN marks USING (fact)
    WHERE mark IS NULL OR EXISTS (FROM all_events e WHERE e.user_id = c.user_id AND e.time > mark)
), stored AS (
    FROM taken
    QUALIFY row_number() OVER (PARTITION BY fact, id ORDER BY run DESC, time DESC NULLS LAST, synced_at DESC) = 1
)
SELECT s.session_id, s.user_id, s.time AS session_start_time,
    count(*) FILTER (a.fact = 'events') AS event_count, count(*) FILTER (a.fact = 'pageviews') AS pageview_count,
    max(a.time) FILTER (a.fact = 'events') AS last_event_time,
    max(a.time) FILTER (a.fact = 'pageviews') AS last_pageview_time
FROM stored s LEFT JOIN stored a ON a.user_id = s.user_id AND a.session_id = s.session_id
WHERE s.fact = 'sessions' GROUP BY ALL
