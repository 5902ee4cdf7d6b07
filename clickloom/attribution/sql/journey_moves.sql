-- How often journeys step from one state to the next; a journey runs through the user's first conversion.
WITH journeys AS (
    FROM visits
    QUALIFY count(*) FILTER (converted) OVER (PARTITION BY user_id ORDER BY time, session_id) = converted::INT
), steps AS (
    SELECT channel, converted, lag(channel, 1, 'start') OVER by_user AS previous, lead(channel) OVER by_user AS next
    FROM journeys WINDOW by_user AS (PARTITION BY user_id ORDER BY time, session_id)
)
SELECT previous AS origin, channel AS target, count(*) AS moves FROM steps GROUP BY ALL
UNION ALL
SELECT channel, if(converted, 'success', 'failure'), count(*) FROM steps WHERE next IS NULL GROUP BY ALL
