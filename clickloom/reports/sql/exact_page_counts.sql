SELECT *, sum(views) OVER (PARTITION BY week)::BIGINT AS week_pageviews
FROM (SELECT date_trunc('week', time)::DATE AS week, domain, path, count(*) AS views FROM clean_pageviews GROUP BY ALL)
