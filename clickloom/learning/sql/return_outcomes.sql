SELECT user_id, count(*) FILTER (time < '2024-03-18') AS prior_sessions,
    bool_or(time >= '2024-03-18' AND time < '2024-04-01') AS returned
FROM clean_sessions GROUP BY ALL HAVING prior_sessions > 0
