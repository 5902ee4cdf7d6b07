WITH activity AS (
    SELECT e.user_id, e.event_id, e.time, epoch(date_trunc('second', e.time)) AS tick,
        if(library = 'mobile', 'mobile', 'web') AS kind
    FROM clean_events e JOIN clean_sessions USING (session_id)
    WHERE library = 'mobile' OR event_table_name = 'pageview'
), marked AS (
    SELECT *, tick - lag(tick) OVER (PARTITION BY user_id, kind ORDER BY time, event_id)
        > if(kind = 'mobile', 300, 1800) AS opens
    FROM activity
)
SELECT user_id, kind, session_index, min(time) AS start_time, max(time) AS end_time, count(*) AS event_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id, kind ORDER BY time, event_id) AS session_index
    FROM marked)
GROUP BY ALL
