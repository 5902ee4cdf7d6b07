WITH columns (source, column_name) AS (
    VALUES ('users', 'user_id'), ('sessions', 'session_id'), ('pageviews', 'event_id'),
        ('user_migrations', 'from_user_id'), ('user_migrations', 'to_user_id')
), holders AS (
    SELECT 'user_id' AS column_name, user_id AS value, count(*) AS n FROM users GROUP BY user_id
    UNION ALL SELECT 'session_id', session_id, count(*) FROM sessions GROUP BY session_id
    UNION ALL SELECT 'event_id', event_id, count(*) FROM pageviews GROUP BY event_id
    UNION ALL SELECT 'from_user_id', from_user_id, count(*) FROM user_migrations GROUP BY from_user_id
    UNION ALL SELECT 'to_user_id', to_user_id, count(*) FROM user_migrations GROUP BY to_user_id
), outcomes AS (
    SELECT source, column_name, coalesce(sum(n), 0)::BIGINT AS rows_checked,
        coalesce(max(n) FILTER (value IS NULL), 0) AS not_null, count(value) FILTER (n > 1) AS "unique"
    FROM columns LEFT JOIN holders USING (column_name) GROUP BY ALL
)
SELECT source, column_name, test, rows_checked, failures, failures = 0 AS passed
FROM outcomes UNPIVOT (failures FOR test IN (not_null, "unique"))
