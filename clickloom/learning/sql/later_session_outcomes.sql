SELECT session_id, user_id, converted FROM visits WHERE time >= '2024-03-11'
