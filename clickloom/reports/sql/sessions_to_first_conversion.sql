WITH journeys AS (
    SELECT converted, row_number() OVER by_user::INT AS session_number,
        epoch(time - min(time) OVER by_user) / 86400 AS days
    FROM visits WINDOW by_user AS (PARTITION BY user_id ORDER BY time, session_id)
    QUALIFY count(*) FILTER (converted) OVER by_user = converted::INT
)
SELECT session_number, count(*) AS users_reaching, count(*) FILTER (converted) AS users_converting,
    avg(converted::INT) AS conversion_rate, avg(days) FILTER (converted) AS avg_days
FROM journeys GROUP BY ALL
