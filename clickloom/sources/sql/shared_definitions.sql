-- The terms that the jobs' statements build on. This clause is put in front of each of them.
WITH
latest_events AS (
    FROM all_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
),
latest_user_events AS (
    FROM all_events
    QUALIFY row_number() OVER (PARTITION BY user_id, event_id ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
),
latest_pageviews AS (
    FROM pageviews QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
),
latest_sessions AS (
    FROM sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY time DESC NULLS LAST, synced_at DESC) = 1
),
session_copies_with_channel AS (
    SELECT *, coalesce(
        if(contains(utm_medium, 'cpc') AND utm_source = 'facebook', 'Facebook Paid', NULL),
        if(contains(utm_medium, 'cpc') AND contains(utm_source, 'bing'), 'Paid Bing Search', NULL),
        if(contains(referrer, 'google') AND (contains(utm_medium, 'cpc') OR contains(landing_page_query, 'gclid')),
           'Paid Google Search', NULL),
        if(referrer IS NULL, 'Direct', NULL),
        if(regexp_matches(referrer, 'google|bing|yahoo|duckduck') AND coalesce(utm_source, utm_medium) IS NULL,
           'Organic Search', NULL),
        if(contains(referrer, 'shop.example.com'), 'shop.example.com', 'Unattributed')
    ) AS channel
    FROM sessions
),
clean_events AS (
    FROM all_events WHERE user_id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time DESC, synced_at DESC) = 1
),
clean_pageviews AS (
    FROM pageviews WHERE user_id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time DESC, synced_at DESC) = 1
),
clean_orders AS (
    FROM order_events WHERE user_id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY time DESC, synced_at DESC) = 1
),
clean_sessions AS (
    FROM session_copies_with_channel WHERE user_id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY time DESC, synced_at DESC) = 1
),
funnel (step, event_table_name) AS (
    VALUES (1, 'add_to_cart'), (2, 'checkout_step_viewed'), (3, 'order_submitted')
),
step_events AS (
    FROM clean_events JOIN funnel USING (event_table_name)
),
ordered_steps AS (
    SELECT *,
        (SELECT min(time) FROM step_events e
         WHERE e.user_id = s.user_id AND e.session_id = s.session_id AND step = 3 AND time >= step_2_time)
             AS step_3_time
    FROM (
        SELECT *,
            (SELECT min(time) FROM step_events e
             WHERE e.user_id = s.user_id AND e.session_id = s.session_id AND step = 2 AND time >= step_1_time)
                 AS step_2_time
        FROM (
            SELECT user_id, session_id, min(time) AS step_1_time
            FROM step_events WHERE step = 1 AND session_id IS NOT NULL GROUP BY ALL
        ) s
    ) s
),
visits AS (
    SELECT s.*, o.user_id IS NOT NULL AS converted
    FROM clean_sessions s
    LEFT JOIN (SELECT DISTINCT user_id, session_id FROM step_events WHERE step = 3) o USING (user_id, session_id)
),
conversion_touches AS (
    SELECT c.session_id AS conversion_id, t.session_id, t.user_id, t.time, t.channel
    FROM visits c JOIN visits t ON t.user_id = c.user_id AND t.time BETWEEN c.time - INTERVAL 14 DAY AND c.time
    WHERE c.converted
),
successors AS (
    SELECT from_user_id, first(to_user_id ORDER BY time DESC NULLS LAST, to_user_id DESC) AS to_user_id
    FROM user_migrations WHERE from_user_id <> to_user_id GROUP BY ALL
),
gap_pageviews AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY time, event_id) AS session_index
    FROM (
        SELECT *, epoch(date_trunc('second', time))::BIGINT AS tick,
            tick - lag(tick) OVER (PARTITION BY user_id ORDER BY time, event_id) AS pause
        FROM clean_pageviews
    )
),
gap_sessions AS (
    SELECT user_id, session_index, min(time) AS start_time, max(time) AS end_time,
        max(tick) - min(tick) AS duration, count(*) AS size
    FROM gap_pageviews GROUP BY ALL
),
rule_labelled_sessions AS (
    SELECT s.session_id, s.user_id, s.time, coalesce(r.channel, 'Unattributed') AS channel, r.priority
    FROM clean_sessions s
    LEFT JOIN utm_channel_mapping r
        ON r.priority IS NOT NULL AND r.channel IS NOT NULL
        AND (attribution_utm_source IS NULL OR utm_source LIKE attribution_utm_source)
        AND (attribution_utm_medium IS NULL OR utm_medium LIKE attribution_utm_medium)
        AND (attribution_referrer IS NULL OR referrer LIKE attribution_referrer)
        AND (attribution_landing_page_query IS NULL OR landing_page_query LIKE attribution_landing_page_query)
    QUALIFY row_number() OVER (PARTITION BY s.session_id ORDER BY r.priority, r.channel) = 1
)
