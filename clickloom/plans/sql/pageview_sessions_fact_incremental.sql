WITH first_run AS (
    FROM pageviews WHERE synced_at < '2024-03-18'
), taken AS (
    SELECT 1 AS run, * FROM first_run
    UNION ALL
    SELECT 2, * FROM pageviews
    WHERE (SELECT max(time) FROM first_run) IS NULL
        OR user_id IN (SELECT user_id FROM all_events WHERE time > (SELECT max(time) FROM first_run))
), kept AS (
    SELECT run, event_id, user_id, time FROM taken
    QUALIFY row_number() OVER (PARTITION BY run, event_id ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
), paused AS (
    SELECT *, epoch(date_trunc('second', time)) AS tick,
        tick - lag(tick) OVER (PARTITION BY run, user_id ORDER BY time, event_id) AS pause
    FROM kept WHERE user_id IS NOT NULL AND time IS NOT NULL
), placed AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY run, user_id ORDER BY time, event_id) AS session_index
    FROM paused
), described AS (
    SELECT run, event_id, md5(user_id || '-' || session_index) AS pageview_session_id, session_index,
        row_number() OVER (whole ORDER BY time, event_id)::INT AS session_sequence_number,
        min(time) OVER whole AS session_start_time, max(time) OVER whole AS session_end_time
    FROM placed WINDOW whole AS (PARTITION BY run, user_id, session_index)
)
SELECT event_id AS pageview_id, user_id, time AS pageview_time, described.* EXCLUDE (run, event_id)
FROM kept LEFT JOIN described USING (run, event_id)
QUALIFY run = max(run) OVER (PARTITION BY event_id)
