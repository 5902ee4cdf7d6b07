WITH counts AS (
    SELECT user_id, session_id, count(*) FILTER (step = 1) AS funnel_position_1,
        count(*) FILTER (step = 2) AS funnel_position_2, count(*) FILTER (step = 3) AS funnel_position_3
    FROM latest_user_events JOIN funnel USING (event_table_name) GROUP BY ALL
)
SELECT session_id, user_id, time AS session_start_time, funnel_position_1, funnel_position_2, funnel_position_3,
    if(funnel_position_3 > 0, 1, 0) AS is_conversion
FROM latest_sessions LEFT JOIN counts USING (user_id, session_id)
