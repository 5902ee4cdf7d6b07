WITH copies AS (
    SELECT 'all_events' AS source, event_id AS id, time, synced_at, t::VARCHAR AS content FROM all_events t
    UNION ALL SELECT 'pageviews', event_id, time, synced_at, t::VARCHAR FROM pageviews t
    UNION ALL SELECT 'sessions', session_id, time, synced_at, t::VARCHAR FROM sessions t
)
SELECT source, synced_at::DATE AS sync_day, count(*) AS row_count,
    count(DISTINCT id) FILTER (synced_at = first_sync) AS new_ids,
    count(*) - count(DISTINCT content) AS exact_repeats,
    count(*) FILTER (synced_at > time + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (time > synced_at) AS future_rows,
    count(*) - count(time) AS untimed_rows,
    max(epoch(synced_at - time)) AS max_delay_seconds
FROM (SELECT *, min(synced_at) OVER (PARTITION BY source, id) AS first_sync FROM copies) GROUP BY ALL
