WITH winners AS (
    SELECT first(channel ORDER BY time, session_id) AS earliest, last(channel ORDER BY time, session_id) AS latest,
        coalesce(last(channel ORDER BY time, session_id) FILTER (channel <> 'Direct'), 'Direct') AS latest_non_direct
    FROM conversion_touches GROUP BY conversion_id
)
SELECT channel,
    (SELECT count(*) FROM winners WHERE earliest = channel) AS first_touch,
    (SELECT count(*) FROM winners WHERE latest = channel) AS last_touch,
    (SELECT count(*) FROM winners WHERE latest_non_direct = channel) AS last_non_direct
FROM (SELECT DISTINCT channel FROM visits)
