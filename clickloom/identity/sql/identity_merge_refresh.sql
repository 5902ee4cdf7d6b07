WITH earlier_successors AS (
    SELECT from_user_id, first(to_user_id ORDER BY time DESC, to_user_id DESC) AS to_user_id
    FROM user_migrations WHERE from_user_id <> to_user_id AND time < '2024-03-18' GROUP BY ALL
), resolved AS (
    SELECT 1 AS run, event_id, time, user_id, coalesce(to_user_id, user_id) AS person
    FROM clean_pageviews LEFT JOIN earlier_successors ON from_user_id = user_id
    UNION ALL
    SELECT 2, event_id, time, user_id, coalesce(to_user_id, user_id)
    FROM clean_pageviews LEFT JOIN successors ON from_user_id = user_id
), paused AS (
    SELECT *, epoch(date_trunc('second', time)) AS tick,
        tick - lag(tick) OVER (PARTITION BY run, person ORDER BY time, event_id) AS pause
    FROM resolved
), indexed AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY run, person ORDER BY time, event_id) AS session_index
    FROM paused
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY run, person, session_index ORDER BY time, event_id) AS place FROM indexed
)
SELECT b.event_id AS pageview_id, b.user_id AS source_user_id, b.person AS user_id,
    b.session_index, b.place::INT AS session_sequence_number,
    a.person <> b.person OR a.session_index <> b.session_index OR a.place <> b.place AS restated
FROM placed a JOIN placed b ON a.event_id = b.event_id AND a.run = 1 AND b.run = 2
