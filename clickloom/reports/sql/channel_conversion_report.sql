SELECT channel, date_trunc('week', time)::DATE AS week, count(*) AS session_count,
    count(DISTINCT user_id) AS user_count,
    count(*) FILTER (converted) AS conversions, avg(converted::INT) AS conversion_rate
FROM visits GROUP BY ALL
