WITH marked AS (
    SELECT *, channel IS DISTINCT FROM lag(channel) OVER (PARTITION BY conversion_id ORDER BY time, session_id)
        AS is_change
    FROM conversion_touches
), paths AS (
    SELECT string_agg(channel, ' > ' ORDER BY time, session_id) FILTER (is_change) AS path, count(*) AS touches
    FROM marked GROUP BY conversion_id
)
SELECT path, count(*) AS conversions, avg(touches) AS avg_touches FROM paths GROUP BY ALL
