WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY time, session_id) AS place FROM clean_sessions
)
SELECT date_trunc('week', s.time)::DATE AS week, utm_source, utm_medium, utm_campaign,
    count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) FILTER (place = 1) AS first_sessions,
    count(event_id) AS order_count, coalesce(sum(revenue_cents), 0)::BIGINT AS revenue_cents
FROM numbered s LEFT JOIN clean_orders USING (user_id, session_id) GROUP BY ALL
