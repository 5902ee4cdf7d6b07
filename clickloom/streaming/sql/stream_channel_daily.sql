SELECT time::DATE AS day, channel, count(*) AS session_count FROM rule_labelled_sessions GROUP BY ALL
