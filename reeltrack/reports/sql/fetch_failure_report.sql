WITH per_request AS (
    SELECT
        endpoint,
        count(*) AS tries,
        count(*) FILTER (status = 200) > 0 AS is_answered,
        count(*) FILTER (status = 404) > 0 AS is_missing,
        first(status ORDER BY response_id) AS first_status
    FROM api_responses
    GROUP BY endpoint, request_key
)
SELECT
    endpoint,
    sum(tries)::BIGINT AS attempts,
    count(*) AS requests,
    count(*) FILTER (is_answered) AS answered,
    count(*) FILTER (is_answered AND first_status IS DISTINCT FROM 200) AS retried,
    count(*) FILTER (NOT is_answered AND is_missing) AS not_found,
    count(*) FILTER (NOT is_answered AND NOT is_missing) AS gave_up,
    max(tries) AS max_attempts
FROM per_request
GROUP BY endpoint
