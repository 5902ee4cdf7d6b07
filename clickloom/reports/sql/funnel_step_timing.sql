WITH waits AS (
    SELECT date_trunc('week', step_1_time)::DATE AS week, unnest([2, 3]) AS to_step,
        unnest([epoch(step_2_time - step_1_time), epoch(step_3_time - step_2_time)]) AS wait
    FROM ordered_steps
)
SELECT week, to_step, count(*) AS session_count, avg(wait) AS avg_seconds,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_seconds,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM waits WHERE wait IS NOT NULL GROUP BY ALL
