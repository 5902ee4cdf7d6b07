WITH cells AS (
    SELECT user_id, session_id, event_table_name AS event_name, count(*) AS n
    FROM clean_events WHERE session_id IS NOT NULL AND event_table_name IS NOT NULL GROUP BY ALL
)
SELECT event_name, sum(n)::BIGINT AS event_count, max(n) AS max_per_session, count(*) AS sessions_with,
    (SELECT count(DISTINCT (user_id, session_id)) FROM cells) - count(*) AS sessions_without
FROM cells GROUP BY event_name
