SELECT level, if(level >= 1, country, NULL) AS country, if(level >= 2, region, NULL) AS region,
    if(level >= 3, city, NULL) AS city,
    count(*) AS session_count, count(DISTINCT user_id) AS user_count, count(*) FILTER (converted) AS conversions
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM visits) GROUP BY 1, 2, 3, 4
