WITH counts AS (
    SELECT user_id, session_id,
        count(*) FILTER (event_table_name IN ('account_created', 'order_submitted')) AS conversion_cnt,
        count(*) FILTER (event_table_name = 'order_submitted') AS orders
    FROM latest_user_events GROUP BY ALL
)
SELECT session_id, user_id, conversion_cnt,
    if(conversion_cnt > 0, 1, 0) AS is_conversion, if(orders > 0, 1, 0) AS is_funnel_conversion
FROM latest_sessions LEFT JOIN counts USING (user_id, session_id)
