WITH holders AS (
    SELECT 'users' AS source, 'user_id' AS column_name, user_id AS key_value,
        count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM users t GROUP BY user_id
    UNION ALL SELECT 'sessions', 'session_id', session_id, count(*), count(DISTINCT t)
    FROM sessions t GROUP BY session_id
    UNION ALL SELECT 'pageviews', 'event_id', event_id, count(*), count(DISTINCT t) FROM pageviews t GROUP BY event_id
    UNION ALL SELECT 'user_migrations', 'from_user_id', from_user_id, count(*), count(DISTINCT t)
    FROM user_migrations t GROUP BY from_user_id
    UNION ALL SELECT 'user_migrations', 'to_user_id', to_user_id, count(*), count(DISTINCT t)
    FROM user_migrations t GROUP BY to_user_id
)
SELECT source, column_name, key_value, if(key_value IS NULL, 'not_null', 'unique') AS test, row_count, distinct_rows
FROM holders WHERE key_value IS NULL OR row_count > 1
