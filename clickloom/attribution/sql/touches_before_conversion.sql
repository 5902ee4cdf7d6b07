SELECT conversion_id AS conversion_session_id, session_id AS touch_session_id, user_id, time AS touch_time,
    row_number() OVER (PARTITION BY conversion_id ORDER BY time, session_id)::INT AS touch_number,
    count(*) OVER (PARTITION BY conversion_id) AS touch_count, channel
FROM conversion_touches
