-- Every waiting id with both payloads and the reason, if any, for which it can't be enriched.
SELECT
    ids.id AS content_id,
    ids.type,
    ids.ext_id,
    t.doc AS title,
    d.doc AS detail,
    CASE
        WHEN '' IN (coalesce(ids.id, ''), coalesce(ids.type, ''), coalesce(ids.ext_id, ''))
            THEN 'missing_required_fields'
        WHEN coalesce(t.shape, 'EMPTY') = 'EMPTY' THEN 'title_empty'
        WHEN t.shape <> 'OBJECT' OR d.shape NOT IN ('OBJECT', 'EMPTY') THEN 'malformed_payload'
    END AS error
FROM content_ids ids
LEFT JOIN answers t ON t.endpoint = 'title' AND t.request_key = ids.id
LEFT JOIN answers d ON d.endpoint = 'detail' AND d.request_key = ids.ext_id
