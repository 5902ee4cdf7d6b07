WITH moves AS (
    SELECT user_id, domain AS from_domain, path AS from_path,
        lead(domain) OVER in_session AS to_domain, lead(path) OVER in_session AS to_path
    FROM gap_pageviews WINDOW in_session AS (PARTITION BY user_id, session_index ORDER BY time, event_id)
    QUALIFY lead(event_id) OVER in_session IS NOT NULL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_domain, from_path) AS share
FROM (SELECT * EXCLUDE (user_id), count(*) AS transitions, count(DISTINCT user_id) AS user_count
    FROM moves GROUP BY ALL)
