WITH entries AS (
    SELECT 'company' AS kind, content_id, unnest(json_extract(detail, '$.production_companies[*]')) AS entry
    FROM accepted_ids
    UNION ALL
    SELECT 'network', content_id, unnest(json_extract(detail, '$.networks[*]')) FROM accepted_ids
)
SELECT
    kind,
    content_id,
    (entry ->> 'id')::BIGINT AS org_id,
    entry ->> 'name' AS org_name,
    'https://image.example/t/p/w92' || nullif(entry ->> 'logo_path', '') AS org_poster
FROM entries
