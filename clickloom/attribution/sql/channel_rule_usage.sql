WITH rules AS (
    SELECT *, row_number() OVER (
        ORDER BY priority, channel, attribution_utm_source NULLS FIRST, attribution_utm_medium NULLS FIRST,
            attribution_referrer NULLS FIRST, attribution_landing_page_query NULLS FIRST) AS rank
    FROM (SELECT DISTINCT * FROM utm_channel_mapping WHERE priority IS NOT NULL AND channel IS NOT NULL)
), matches AS (
    SELECT rank, row_number() OVER by_rank = 1 AS wins, lead(r.channel, 1, 'Unattributed') OVER by_rank AS fallback
    FROM rules r
    JOIN clean_sessions s
        ON (attribution_utm_source IS NULL OR utm_source LIKE attribution_utm_source)
        AND (attribution_utm_medium IS NULL OR utm_medium LIKE attribution_utm_medium)
        AND (attribution_referrer IS NULL OR referrer LIKE attribution_referrer)
        AND (attribution_landing_page_query IS NULL OR landing_page_query LIKE attribution_landing_page_query)
    WINDOW by_rank AS (PARTITION BY session_id ORDER BY rank)
)
SELECT r.* EXCLUDE (rank), count(wins) AS sessions_matched, count(*) FILTER (wins) AS sessions_won,
    count(*) FILTER (wins AND channel <> fallback) AS sessions_decided,
    CASE
        WHEN sessions_matched = 0 THEN 'unused' WHEN sessions_won = 0 THEN 'shadowed'
        WHEN sessions_decided = 0 THEN 'redundant' ELSE 'active'
    END AS status
FROM rules r LEFT JOIN matches USING (rank)
GROUP BY 1, 2, 3, 4, 5, 6
