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
), ids AS (
    SELECT fact, id, min(run) AS first_run, max(run) AS last_run FROM taken GROUP BY ALL
), runs AS (
    SELECT 1 AS run, fact, NULL::TIMESTAMP AS mark FROM marks UNION ALL SELECT 2, fact, mark FROM marks
)
SELECT run, fact, mark,
    if(mark IS NULL, NULL, (SELECT count(DISTINCT user_id) FROM all_events WHERE time > mark)) AS active_users,
    count(*) FILTER (first_run = run) AS rows_inserted,
    count(*) FILTER (first_run < run AND last_run = run) AS rows_replaced,
    count(*) FILTER (first_run <= run) AS rows_stored
FROM runs LEFT JOIN ids USING (fact) GROUP BY run, fact, mark
