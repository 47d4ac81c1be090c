SELECT 'genre' AS kind, content_id, unnest(title ->> '$.genres[*]') AS tag_name FROM accepted_ids
UNION ALL
SELECT 'interest', content_id, unnest(title ->> '$.interests[*]') FROM accepted_ids
