WITH misses AS (
    SELECT 'event_session' AS check_name, session_id AS missing_id, synced_at
    FROM all_events ANTI JOIN sessions USING (session_id)
    UNION ALL SELECT 'pageview_session', session_id, synced_at FROM pageviews ANTI JOIN sessions USING (session_id)
    UNION ALL SELECT 'session_user', user_id, synced_at FROM sessions ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'pageview_event', event_id, synced_at FROM pageviews ANTI JOIN all_events USING (event_id)
    UNION ALL SELECT 'event_pageview', event_id, synced_at FROM all_events ANTI JOIN pageviews USING (event_id)
    WHERE event_table_name = 'pageview'
)
SELECT check_name, missing_id, count(*) AS row_count, min(synced_at) AS first_synced_at
FROM misses WHERE missing_id IS NOT NULL GROUP BY ALL
