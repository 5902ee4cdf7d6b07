SELECT user_id, count(DISTINCT session_id) AS session_count,
    count(*) FILTER (event_table_name = 'pageview') AS pageview_count, count(*) FILTER (step = 1) AS cart_count,
    count(*) FILTER (step = 2) AS checkout_count, count(*) FILTER (step = 3) AS order_count
FROM clean_events LEFT JOIN funnel USING (event_table_name) GROUP BY ALL
