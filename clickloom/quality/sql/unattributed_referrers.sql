SELECT
    nullif(translate(regexp_extract(referrer, '^[A-Za-z]+://([^/?#:]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
    utm_source, utm_medium, count(*) AS session_count, count(DISTINCT user_id) AS user_count
FROM clean_sessions WHERE channel = 'Unattributed' GROUP BY ALL
