-- Each request's first successful attempt. The shape is a JSON type, EMPTY for no content, or BROKEN.
WITH first_successes AS (
    SELECT endpoint, request_key, body, try_cast(body AS JSON) AS doc
    FROM api_responses
    WHERE status = 200
    QUALIFY response_id = min(response_id) OVER (PARTITION BY endpoint, request_key)
)
SELECT
    endpoint,
    request_key,
    doc,
    CASE
        WHEN body IS NULL OR json(doc)::VARCHAR IN ('null', '{}') THEN 'EMPTY'
        ELSE coalesce(json_type(doc), 'BROKEN')
    END AS shape
FROM first_successes
