WITH paused AS (
    SELECT event_id, user_id, time, epoch(date_trunc('second', time))::BIGINT AS tick,
        tick - lag(tick) OVER (PARTITION BY user_id ORDER BY time, event_id) AS pause
    FROM latest_pageviews WHERE user_id IS NOT NULL AND time IS NOT NULL
), placed AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER by_user AS session_index, row_number() OVER by_user AS place
    FROM paused WINDOW by_user AS (PARTITION BY user_id ORDER BY time, event_id)
), bounds AS (
    SELECT user_id, session_index, min(place) AS first_place,
        min(time) AS session_start_time, max(time) AS session_end_time,
        arg_min(event_id, place) AS session_first_pageview_id, arg_max(event_id, place) AS session_last_pageview_id,
        min(tick) AS session_start_epoch, max(tick) AS session_end_epoch
    FROM placed GROUP BY ALL
)
SELECT p.event_id AS pageview_id, p.user_id, p.session_id, p.time AS pageview_time,
    p.* EXCLUDE (event_id, user_id, session_id, time, synced_at),
    md5(b.user_id || '-' || b.session_index) AS pageview_session_id, b.session_index,
    (place - first_place + 1)::INT AS session_sequence_number,
    b.* EXCLUDE (user_id, session_index, first_place)
FROM latest_pageviews p
LEFT JOIN placed ON placed.event_id = p.event_id
LEFT JOIN bounds b ON b.user_id = placed.user_id AND b.session_index = placed.session_index
