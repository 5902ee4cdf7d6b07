WITH rated AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(time) RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
    ) AS rate
    FROM clean_events
)
SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS user_rank, count(*) AS event_count,
    count(*) / sum(count(*)) OVER () AS event_share, count(DISTINCT session_id) AS session_count,
    count(DISTINCT time::DATE) AS active_days, max(rate) AS peak_per_minute
FROM rated GROUP BY user_id QUALIFY user_rank <= 100
