WITH carts AS (
    SELECT user_id, session_id, max(time) AS last_add_time
    FROM step_events WHERE step = 1 AND session_id IS NOT NULL GROUP BY ALL
)
SELECT *,
    (SELECT last(gtm_cart_data_cart_value ORDER BY time, event_id) FROM clean_pageviews p
     WHERE p.user_id = c.user_id AND p.session_id = c.session_id AND gtm_cart_data_cart_value IS NOT NULL)
         AS cart_value,
    (SELECT min(time) FROM step_events o
     WHERE step = 3 AND o.user_id = c.user_id AND o.session_id IS DISTINCT FROM c.session_id
        AND time BETWEEN last_add_time AND last_add_time + INTERVAL 14 DAY) AS recovered_time
FROM carts c
WHERE NOT EXISTS (
    FROM step_events o
    WHERE step = 3 AND o.user_id = c.user_id AND o.session_id = c.session_id AND time >= last_add_time
)
