WITH new_funnel (step, event_table_name) AS (
    VALUES (1, 'add_to_cart'), (2, 'checkout_step_viewed'), (3, 'account_created'), (4, 'order_submitted')
), counts AS (
    SELECT user_id, session_id,
        count(*) FILTER (step = 1) AS funnel_position_1, count(*) FILTER (step = 2) AS funnel_position_2,
        count(*) FILTER (step = 3) AS funnel_position_3, count(*) FILTER (step = 4) AS funnel_position_4,
        count(*) FILTER (step IN (3, 4)) AS conversion_cnt
    FROM latest_user_events JOIN new_funnel USING (event_table_name) GROUP BY ALL
)
SELECT session_id, user_id, counts.* EXCLUDE (user_id, session_id), if(conversion_cnt > 0, 1, 0) AS is_conversion
FROM latest_sessions LEFT JOIN counts USING (user_id, session_id)
