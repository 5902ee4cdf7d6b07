WITH RECURSIVE links AS (
    SELECT from_user_id AS a, to_user_id AS b FROM user_migrations
    UNION SELECT user_id, min(user_id) OVER (PARTITION BY identity) FROM users WHERE identity <> ''
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach (user_id, origin) AS (
    SELECT user_id, user_id FROM (SELECT user_id FROM users UNION SELECT a FROM edges) WHERE user_id IS NOT NULL
    UNION
    SELECT b, origin FROM reach JOIN edges ON a = user_id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS id_count
FROM (SELECT user_id, min(origin) AS person_id FROM reach GROUP BY ALL)
