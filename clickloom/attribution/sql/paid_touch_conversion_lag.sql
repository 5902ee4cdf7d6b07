WITH followed AS (
    SELECT t.channel, floor(epoch(min(c.time) - t.time) / 86400)::INT AS lag_days,
        epoch((SELECT max(synced_at) FROM sessions) - t.time) / 86400 AS age_days
    FROM visits t LEFT JOIN visits c ON c.converted AND c.user_id = t.user_id AND c.time >= t.time
    WHERE t.channel IN ('Facebook Paid', 'Paid Bing Search', 'Paid Google Search')
    GROUP BY t.session_id, t.channel, t.time
)
SELECT l.*, count(f.channel) AS observed_touches,
    count(*) FILTER (f.lag_days <= l.lag_days) / nullif(observed_touches, 0) AS converted_share
FROM (SELECT channel, lag_days, count(*) AS touches FROM followed WHERE lag_days IS NOT NULL GROUP BY ALL) l
LEFT JOIN followed f ON f.channel = l.channel AND f.age_days >= l.lag_days + 1
GROUP BY l.channel, l.lag_days, l.touches
