WITH paused AS (
    SELECT *, epoch(date_trunc('second', time))::BIGINT AS tick,
        tick - lag(tick) OVER (PARTITION BY user_id ORDER BY time, event_id) AS pause
    FROM (SELECT DISTINCT event_id, user_id, time FROM pageviews WHERE user_id IS NOT NULL AND time IS NOT NULL)
)
SELECT user_id, min(time) AS start_time, max(time) AS end_time, count(*) AS hit_count,
    max(tick) - min(tick) AS duration_seconds
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY time, event_id) AS number
    FROM paused)
GROUP BY user_id, number
