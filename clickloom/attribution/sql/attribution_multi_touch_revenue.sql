WITH pairs AS (
    SELECT event_id, coalesce(revenue_cents, 0) AS revenue, utm_source, utm_medium,
        pow(0.5, epoch(o.time - s.time) / 86400 / 7) AS weight
    FROM clean_orders o
    JOIN clean_sessions s ON s.user_id = o.user_id AND s.time BETWEEN o.time - INTERVAL 14 DAY AND o.time
), shares AS (
    SELECT *, 1 / count(*) OVER by_order AS linear, weight / sum(weight) OVER by_order AS decayed
    FROM pairs WINDOW by_order AS (PARTITION BY event_id)
)
SELECT utm_source, utm_medium, sum(linear) AS linear_orders,
    sum(linear * revenue) AS linear_revenue_cents, sum(decayed * revenue) AS decay_revenue_cents
FROM shares GROUP BY ALL
