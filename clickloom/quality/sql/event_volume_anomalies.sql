WITH days AS (
    SELECT unnest(generate_series(min(synced_at)::DATE + 28, DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day
    FROM all_events
), compared AS (
    SELECT event_table_name AS event_name, day, count(*) FILTER (seen = day) AS event_count,
        count(*) FILTER (seen < day) / 4 AS usual_count
    FROM (SELECT day, day - unnest([0, 7, 14, 21, 28]) AS seen FROM days) JOIN clean_events ON time::DATE = seen
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN event_count <= least(usual_count / 2, usual_count - 20) THEN 'drop'
        WHEN event_count >= greatest(usual_count * 2, usual_count + 20) THEN 'spike'
        ELSE 'normal'
    END AS status
FROM compared
