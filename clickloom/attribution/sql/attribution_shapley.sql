WITH members AS (
    SELECT channel, count(*) OVER (PARTITION BY conversion_id) AS size
    FROM (SELECT DISTINCT conversion_id, channel FROM conversion_touches)
)
SELECT channel, count(*) AS conversions_touched, count(*) FILTER (size = 1) AS sole_conversions, sum(1 / size) AS credit
FROM members GROUP BY ALL
