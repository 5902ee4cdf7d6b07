WITH holders AS (
    SELECT 'events' AS fact, count(*) AS n FROM latest_user_events GROUP BY event_id
    UNION ALL SELECT 'pageviews', count(*) FROM latest_pageviews GROUP BY event_id
    UNION ALL SELECT 'sessions', count(*) FROM latest_sessions GROUP BY session_id
)
SELECT fact, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS key_count, count(*) FILTER (n > 1) AS failures,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS failing_rows, failures = 0 AS passed
FROM (VALUES ('events'), ('pageviews'), ('sessions')) facts (fact) LEFT JOIN holders USING (fact)
GROUP BY fact
