WITH newest AS (
    SELECT 'users' AS source, max(last_modified) AS loaded_at FROM users
    UNION ALL SELECT 'sessions', max(synced_at) FROM sessions
    UNION ALL SELECT 'pageviews', max(synced_at) FROM pageviews
    UNION ALL SELECT 'all_events', max(synced_at) FROM all_events
)
SELECT *, epoch(TIMESTAMP '2024-04-01 06:00:00' - loaded_at) AS age_seconds,
    if(age_seconds <= 86400, 'pass', 'warn') AS status
FROM newest
