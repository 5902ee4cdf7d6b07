WITH copies AS (
    SELECT 'events' AS fact, user_id, time, synced_at FROM all_events
    UNION ALL SELECT 'pageviews', user_id, time, synced_at FROM pageviews
    UNION ALL SELECT 'sessions', user_id, time, synced_at FROM sessions
), marks AS (
    SELECT fact, max(time) AS mark FROM copies WHERE synced_at < '2024-03-18' GROUP BY ALL
), active AS (
    SELECT fact, user_id, mark, count(DISTINCT event_id) AS new_events
    FROM marks JOIN all_events ON time > mark AND user_id IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM copies c WHERE c.fact = a.fact AND c.user_id = a.user_id) AS history_rows
FROM active a
