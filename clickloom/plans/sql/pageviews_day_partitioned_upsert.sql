WITH first_load AS (
    SELECT event_id AS old_id, max(time)::DATE AS old_day FROM pageviews WHERE synced_at < '2024-03-18' GROUP BY ALL
)
SELECT time::DATE AS day, count(*) AS pageview_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (old_id IS NULL) AS inserted,
    count(old_id) FILTER (old_day IS DISTINCT FROM time::DATE) AS moved_in
FROM latest_pageviews LEFT JOIN first_load ON old_id = event_id GROUP BY ALL
