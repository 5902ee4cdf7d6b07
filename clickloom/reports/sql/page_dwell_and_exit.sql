WITH views AS (
    SELECT *, lead(tick) OVER (PARTITION BY user_id, session_index ORDER BY time, event_id) - tick AS dwell
    FROM gap_pageviews
)
SELECT domain, path, count(*) AS pageview_count, count(DISTINCT (user_id, session_index)) AS session_count,
    count(*) - count(dwell) AS exits, exits / pageview_count AS exit_rate, avg(dwell) AS avg_dwell_seconds
FROM views GROUP BY domain, path
