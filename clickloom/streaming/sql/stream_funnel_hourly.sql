SELECT date_trunc('hour', time) AS hour_start, step AS funnel_position,
    count(DISTINCT event_id) AS event_count, count(DISTINCT user_id) AS user_count
FROM all_events JOIN funnel USING (event_table_name) WHERE time IS NOT NULL GROUP BY ALL
