WITH configured (event_table_name) AS (
    VALUES ('add_to_cart'), ('checkout_step_viewed'), ('order_submitted'), ('account_created')
), counts AS (
    SELECT event_table_name, count(DISTINCT event_id) AS event_count
    FROM (FROM all_events UNION ALL BY NAME FROM configured) GROUP BY ALL
)
SELECT event_table_name AS event_name, event_count, coalesce(step, 0) AS funnel_position,
    event_name IN ('account_created', 'order_submitted') AS is_conversion,
    CASE
        WHEN event_name IN (FROM configured) THEN if(event_count > 0, 'ok', 'missing')
        WHEN translate(trim(event_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            IN (FROM configured)
            THEN 'near_miss'
        ELSE 'other'
    END AS status
FROM counts LEFT JOIN funnel USING (event_table_name)
