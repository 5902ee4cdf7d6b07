WITH counts AS (
    SELECT user_id, session_id, count(*) FILTER (step = 1) AS funnel_position_1,
        count(*) FILTER (step = 2) AS funnel_position_2, count(*) FILTER (step = 3) AS funnel_position_3
    FROM latest_user_events JOIN funnel USING (event_table_name) GROUP BY ALL
), kept AS (
    FROM session_copies_with_channel
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
)
SELECT session_id, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY time NULLS LAST, session_id)::INT AS session_sequence_num,
    time AS session_start_time,
    time - INTERVAL 14 DAY AS conversion_lookback_14d, time + INTERVAL 14 DAY AS conversion_lookforward_14d,
    country, region, city, ip, referrer, landing_page, landing_page_query, landing_page_hash, browser,
    utm_source, utm_campaign, utm_medium, utm_term, utm_content,
    funnel_position_1, funnel_position_2, funnel_position_3, funnel_position_3 AS conversion_cnt,
    if(funnel_position_3 > 0, 1, 0) AS is_conversion, channel
FROM kept LEFT JOIN counts USING (user_id, session_id)
