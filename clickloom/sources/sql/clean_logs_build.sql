WITH sizes (source, raw_rows, usable_rows, clean_rows) AS (
    SELECT 'all_events', count(*), count(time) FILTER (user_id IS NOT NULL), (SELECT count(*) FROM clean_events)
    FROM all_events
    UNION ALL
    SELECT 'pageviews', count(*), count(time) FILTER (user_id IS NOT NULL), (SELECT count(*) FROM clean_pageviews)
    FROM pageviews
    UNION ALL
    SELECT 'sessions', count(*), count(time) FILTER (user_id IS NOT NULL), (SELECT count(*) FROM clean_sessions)
    FROM sessions
    UNION ALL
    SELECT 'order_events', count(*), count(time) FILTER (user_id IS NOT NULL), (SELECT count(*) FROM clean_orders)
    FROM order_events
)
SELECT source, raw_rows, raw_rows - usable_rows AS unusable_rows, usable_rows - clean_rows AS superseded_rows,
    clean_rows
FROM sizes
