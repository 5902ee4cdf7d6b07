WITH offers AS (
    SELECT 'identity' AS kind, identity AS match_value, * FROM users
    UNION ALL
    SELECT 'email', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), *
    FROM users
)
SELECT kind, match_value, count(*) AS user_count,
    first(user_id ORDER BY joindate NULLS LAST, user_id) AS first_user_id, max(last_modified) AS last_modified
FROM offers WHERE match_value <> '' GROUP BY ALL HAVING count(*) > 1
