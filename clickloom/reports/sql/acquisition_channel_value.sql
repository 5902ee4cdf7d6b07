WITH arrivals AS (
    SELECT coalesce(to_user_id, user_id) AS person, time, channel
    FROM clean_sessions LEFT JOIN successors ON from_user_id = user_id
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY time, session_id) = 1
), purchases AS (
    SELECT coalesce(to_user_id, user_id) AS buyer, time, revenue_cents
    FROM clean_orders LEFT JOIN successors ON from_user_id = user_id
), veterans AS (
    SELECT coalesce(to_user_id, user_id) FROM users LEFT JOIN successors ON from_user_id = user_id
    WHERE joindate::DATE < (SELECT min(synced_at)::DATE FROM sessions)
), last_sync AS (
    SELECT max(synced_at) FROM sessions
)
SELECT date_trunc('week', a.time)::DATE AS cohort_week, channel, person NOT IN (FROM veterans) AS is_new,
    count(DISTINCT person) AS user_count,
    count(DISTINCT buyer) AS buyer_count, count(buyer) AS order_count,
    coalesce(sum(p.revenue_cents), 0)::BIGINT AS revenue_cents,
    coalesce(sum(p.revenue_cents), 0) / user_count AS revenue_cents_per_user,
    greatest(floor(epoch((FROM last_sync) - max(a.time)) / 86400), 0)::BIGINT AS observed_days,
    max(a.time) + INTERVAL 28 DAY <= (FROM last_sync) AS is_complete
FROM arrivals a LEFT JOIN purchases p ON buyer = person AND p.time BETWEEN a.time AND a.time + INTERVAL 28 DAY
GROUP BY 1, 2, 3
