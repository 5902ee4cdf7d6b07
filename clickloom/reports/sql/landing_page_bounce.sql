WITH entries AS (
    SELECT first(domain ORDER BY time, event_id) AS domain, first(path ORDER BY time, event_id) AS path,
        count(*) AS size
    FROM gap_pageviews GROUP BY user_id, session_index
)
SELECT domain, path, count(*) AS session_count, count(*) FILTER (size = 1) AS bounces,
    bounces / session_count AS bounce_rate, avg(size) AS avg_pageviews
FROM entries GROUP BY domain, path
