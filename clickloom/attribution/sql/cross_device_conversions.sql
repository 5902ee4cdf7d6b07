WITH resolved AS (
    SELECT s.*, coalesce(to_user_id, user_id) AS person
    FROM clean_sessions s LEFT JOIN successors ON from_user_id = user_id
), purchases AS (
    SELECT session_id, coalesce(to_user_id, user_id) AS person
    FROM step_events LEFT JOIN successors ON from_user_id = user_id WHERE step = 3
), journeys AS (
    SELECT c.session_id, first(t.device_type ORDER BY t.time, t.session_id) AS first_device_type,
        c.device_type AS conversion_device_type, count(DISTINCT t.user_id) AS ids
    FROM (FROM resolved SEMI JOIN purchases USING (session_id, person)) c
    JOIN resolved t ON t.person = c.person AND t.time BETWEEN c.time - INTERVAL 14 DAY AND c.time
    GROUP BY ALL
)
SELECT first_device_type, conversion_device_type, count(*) AS conversions, count(*) FILTER (ids > 1) AS stitched
FROM journeys GROUP BY ALL
