WITH steps AS (
    SELECT coalesce(to_user_id, user_id) AS person, event_id, step, time
    FROM step_events LEFT JOIN successors ON from_user_id = user_id
), to_second AS (
    SELECT a.person, a.event_id, a.time AS opened, min(b.time) AS second_time
    FROM steps a
    LEFT JOIN steps b ON b.person = a.person AND b.step = 2 AND b.time BETWEEN a.time AND a.time + INTERVAL 14 DAY
    WHERE a.step = 1 GROUP BY ALL
), attempts AS (
    SELECT *, 1 + (second_time IS NOT NULL)::INT + EXISTS (
        FROM steps c
        WHERE c.person = a.person AND c.step = 3 AND c.time BETWEEN second_time AND opened + INTERVAL 14 DAY
    )::INT AS reached
    FROM to_second a
)
SELECT person AS user_id, count(*) AS attempts, max(reached) AS steps_reached,
    first(opened ORDER BY reached DESC, opened) AS entry_time
FROM attempts GROUP BY ALL
