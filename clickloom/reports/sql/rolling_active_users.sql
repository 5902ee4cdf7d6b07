WITH active AS (
    SELECT DISTINCT user_id, time::DATE AS day FROM clean_events
)
SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
    count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
    users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 27 AND d.day GROUP BY d.day
