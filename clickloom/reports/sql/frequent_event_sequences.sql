WITH placed AS (
    SELECT user_id, session_id, event_table_name AS name,
        row_number() OVER (PARTITION BY user_id, session_id ORDER BY time, event_id) AS place
    FROM clean_events WHERE session_id IS NOT NULL AND event_table_name <> 'pageview'
), ordering AS (
    SELECT user_id, session_id, min(place) AS order_place FROM placed WHERE name = 'order_submitted' GROUP BY ALL
), trails AS (
    FROM placed JOIN ordering USING (user_id, session_id) WHERE place < order_place
), supported AS (
    SELECT user_id, session_id, a.name AS event_1, b.name AS event_2, NULL AS event_3
    FROM trails a JOIN trails b USING (user_id, session_id) WHERE a.place < b.place
    UNION
    SELECT user_id, session_id, a.name, b.name, c.name
    FROM trails a JOIN trails b USING (user_id, session_id) JOIN trails c USING (user_id, session_id)
    WHERE a.place < b.place AND b.place < c.place
)
SELECT event_1, event_2, event_3, count(*) AS session_count, count(*) / (SELECT count(*) FROM ordering) AS support
FROM supported GROUP BY event_1, event_2, event_3 HAVING 100 * count(*) >= (SELECT count(*) FROM ordering)
