SELECT *, count(*) OVER (PARTITION BY session_id) > 1 AS is_split,
    count(*) OVER (PARTITION BY user_id, session_index) > 1 AS is_merged
FROM (
    SELECT user_id, session_index, session_id, count(*) AS pageview_count, min(time) AS first_time,
        max(time) AS last_time
    FROM gap_pageviews WHERE session_id IS NOT NULL GROUP BY ALL
)
