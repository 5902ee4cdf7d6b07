WITH copies AS (
    SELECT 'events' AS fact, event_id AS id, user_id, time, synced_at FROM all_events
    UNION ALL SELECT 'pageviews', event_id, user_id, time, synced_at FROM pageviews
    UNION ALL SELECT 'sessions', session_id, user_id, time, synced_at FROM sessions
), facts (fact) AS (
    VALUES ('events'), ('pageviews'), ('sessions')
), taken_1 AS (
    SELECT 1 AS run, fact, id, max(time) AS time FROM copies WHERE synced_at < '2024-03-18' GROUP BY ALL
), marks_2 AS (
    SELECT 2 AS run, fact, max(time) AS mark FROM facts LEFT JOIN taken_1 USING (fact) GROUP BY fact
), active_2 AS (
    SELECT DISTINCT run, fact, user_id FROM marks_2 JOIN all_events ON time > mark AND synced_at < '2024-03-25'
), taken_2 AS (
    SELECT 2 AS run, fact, id, max(time) AS time
    FROM copies JOIN marks_2 USING (fact) LEFT JOIN active_2 a USING (fact, user_id)
    WHERE synced_at < '2024-03-25' AND (mark IS NULL OR a.user_id IS NOT NULL) GROUP BY fact, id
), marks_3 AS (
    SELECT 3 AS run, fact, max(time) AS mark
    FROM facts LEFT JOIN (FROM taken_2 UNION ALL FROM taken_1 ANTI JOIN taken_2 USING (fact, id)) USING (fact)
    GROUP BY fact
), active_3 AS (
    SELECT DISTINCT run, fact, user_id FROM marks_3 JOIN all_events ON time > mark
), taken_3 AS (
    SELECT 3 AS run, fact, id, max(time) AS time
    FROM copies JOIN marks_3 USING (fact) LEFT JOIN active_3 a USING (fact, user_id)
    WHERE mark IS NULL OR a.user_id IS NOT NULL GROUP BY fact, id
), taken AS (
    SELECT *, run = min(run) OVER (PARTITION BY fact, id) AS is_new
    FROM (FROM taken_1 UNION ALL FROM taken_2 UNION ALL FROM taken_3)
), active AS (
    FROM active_2 UNION ALL FROM active_3
)
SELECT run, fact, mark,
    if(mark IS NULL, NULL, (SELECT count(user_id) FROM active a WHERE a.fact = m.fact AND a.run = m.run))
        AS active_users,
    (SELECT count(*) FROM taken t WHERE t.fact = m.fact AND t.run = m.run AND is_new) AS rows_inserted,
    (SELECT count(*) FROM taken t WHERE t.fact = m.fact AND t.run = m.run AND NOT is_new) AS rows_replaced,
    (SELECT count(*) FROM taken t WHERE t.fact = m.fact AND t.run <= m.run AND is_new) AS rows_stored
FROM (SELECT 1 AS run, fact, NULL::TIMESTAMP AS mark FROM facts UNION ALL FROM marks_2 UNION ALL FROM marks_3) m
