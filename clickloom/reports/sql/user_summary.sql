WITH by_sessions AS (
    SELECT user_id, count(*) AS sessions, min(time) AS first_session_time, max(time) AS last_session_time,
        first(utm_source ORDER BY time, session_id) AS first_utm_source
    FROM clean_sessions GROUP BY ALL
), by_pageviews AS (
    SELECT user_id, count(*) AS views,
        any_value(gtm_user_data_visitor_type ORDER BY time DESC, event_id DESC) AS visitor_type
    FROM clean_pageviews GROUP BY ALL
), by_orders AS (
    SELECT user_id, count(*) AS purchases, sum(revenue_cents)::BIGINT AS revenue FROM clean_orders GROUP BY ALL
)
SELECT user_id, identity, joindate, coalesce(sessions, 0) AS session_count, coalesce(views, 0) AS pageview_count,
    coalesce(purchases, 0) AS order_count, coalesce(revenue, 0) AS revenue_cents,
    first_session_time, last_session_time, first_utm_source, visitor_type
FROM users LEFT JOIN by_sessions USING (user_id) LEFT JOIN by_pageviews USING (user_id)
    LEFT JOIN by_orders USING (user_id)
