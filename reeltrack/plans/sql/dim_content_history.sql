WITH observations AS (
    SELECT *, (status, average_rating, budget, revenue) AS state
    FROM content_detail record
    QUALIFY row_number() OVER (PARTITION BY content_id, updated_at ORDER BY record) = 1
), changes AS (
    SELECT * FROM observations
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY content_id ORDER BY updated_at)
)
SELECT
    content_id,
    (row_number() OVER in_time)::INT AS version_no,
    status,
    average_rating,
    budget,
    revenue,
    updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to,
    lead(updated_at) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY content_id ORDER BY updated_at)
