SELECT event_id AS pageview_id, user_id, session_id, time AS pageview_time,
    * EXCLUDE (event_id, user_id, session_id, time, synced_at)
FROM latest_pageviews
