SELECT t.session_id, t.user_id, t.time AS touch_time, t.channel, count(c.session_id) AS conversions,
    first(c.session_id ORDER BY c.time, c.session_id) AS first_conversion_session_id
FROM visits t
LEFT JOIN visits c ON c.converted AND c.user_id = t.user_id AND c.time BETWEEN t.time AND t.time + INTERVAL 14 DAY
WHERE t.channel IN ('Facebook Paid', 'Paid Bing Search', 'Paid Google Search')
GROUP BY ALL
