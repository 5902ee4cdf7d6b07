WITH last_views AS (
    FROM clean_pageviews
    QUALIFY row_number() OVER (PARTITION BY user_id, session_id ORDER BY time DESC, event_id DESC) = 1
)
SELECT if(step_2_time IS NULL, 1, 2) AS steps_reached, domain, path, event_id IS NOT NULL AS has_pageview,
    count(*) AS session_count, count(DISTINCT user_id) AS user_count
FROM ordered_steps LEFT JOIN last_views USING (user_id, session_id) WHERE step_3_time IS NULL GROUP BY ALL
