SELECT s.user_id, s.session_id, e.event_id, min(epoch(e.time - s.time)) AS lag_seconds
FROM session_copies_with_channel s
JOIN all_events e ON e.user_id = s.user_id AND e.time BETWEEN s.time AND s.time + INTERVAL 14 DAY
WHERE channel IN ('Facebook Paid', 'Paid Bing Search', 'Paid Google Search')
    AND event_table_name IN ('account_created', 'order_submitted')
GROUP BY ALL
