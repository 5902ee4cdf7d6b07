WITH tags AS (
    SELECT session_id, string_split(regexp_replace(landing_page_query, '^\?', ''), '&') AS pieces,
        unnest(['utm_source', 'utm_medium', 'utm_campaign', 'utm_term', 'utm_content']) AS tag,
        unnest([utm_source, utm_medium, utm_campaign, utm_term, utm_content]) AS stored_value
    FROM clean_sessions
), found AS (
    SELECT *, substr(list_filter(pieces, lambda piece: starts_with(piece, tag || '='))[1], length(tag) + 2) AS encoded
    FROM tags
)
SELECT session_id, tag,
    if(contains(regexp_replace(encoded, '%[0-9A-Fa-f]{2}', 'x', 'g'), '%'), encoded,
        coalesce(try(url_decode(replace(encoded, '+', ' '))), encoded)) AS parsed_value,
    stored_value
FROM found WHERE parsed_value IS DISTINCT FROM stored_value
