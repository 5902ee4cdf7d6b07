WITH counts AS (
    SELECT f.step AS funnel_position, f.event_table_name AS event_name, count(event_id) AS event_count,
        count(DISTINCT (user_id, session_id)) FILTER (session_id IS NOT NULL) AS session_count,
        count(DISTINCT user_id) AS user_count
    FROM funnel f LEFT JOIN step_events USING (step) GROUP BY ALL
)
SELECT *, session_count / nullif(lag(session_count) OVER (ORDER BY funnel_position), 0) AS session_rate,
    user_count / nullif(lag(user_count) OVER (ORDER BY funnel_position), 0) AS user_rate
FROM counts
