WITH audiences AS (
    SELECT channel, list(DISTINCT user_id) AS members FROM clean_sessions GROUP BY ALL
)
SELECT a.channel AS channel_a, b.channel AS channel_b,
    list_unique(a.members || b.members) AS in_either, len(list_intersect(a.members, b.members)) AS in_both
FROM audiences a JOIN audiences b ON a.channel < b.channel
