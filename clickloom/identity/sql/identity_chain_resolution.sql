WITH RECURSIVE walks AS (
    SELECT DISTINCT user_id, user_id AS here, [user_id] AS trail
    FROM (SELECT unnest([from_user_id, to_user_id]) AS user_id FROM user_migrations WHERE from_user_id <> to_user_id)
    UNION ALL
    SELECT user_id, to_user_id, list_append(trail, to_user_id)
    FROM walks JOIN successors ON from_user_id = here WHERE NOT list_contains(trail, to_user_id)
), whole_walks AS (
    FROM walks QUALIFY len(trail) = max(len(trail)) OVER (PARTITION BY user_id)
)
SELECT user_id, if(to_user_id IS NULL, here, list_min(trail[list_position(trail, to_user_id):])) AS final_user_id,
    (list_position(trail, final_user_id) - 1)::INT AS hops, to_user_id IS NOT NULL AS cyclic
FROM whole_walks LEFT JOIN successors ON from_user_id = here
