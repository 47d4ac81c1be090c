WITH run AS (
    SELECT ids.*, t.shape AS title_shape, t.doc AS title, d.shape AS detail_shape, d.doc AS detail
    FROM ingest_content_ids ids
    LEFT JOIN answers t ON t.endpoint = 'title' AND t.request_key = ids.id
    LEFT JOIN answers d ON d.endpoint = 'detail' AND d.request_key = ids.ext_id
    WHERE ids.id <> ''
), listed AS (
    SELECT id AS content_id, max(try_cast(detail ->> 'popularity' AS DECIMAL(10, 2))) AS popularity
    FROM run
    WHERE detail_shape = 'OBJECT'
    GROUP BY id
), today AS (
    SELECT *, (row_number() OVER (ORDER BY popularity DESC NULLS LAST, content_id))::INT AS rank FROM listed
), eve AS (
    SELECT content_id, rank FROM fact_popularity_backfill WHERE load_date = DATE '2024-02-29'
), enriched AS (
    SELECT DISTINCT id, title ->> 'primaryTitle' AS primary_title
    FROM run
    WHERE type <> '' AND ext_id <> '' AND title_shape = 'OBJECT'
        AND coalesce(detail_shape, 'EMPTY') IN ('OBJECT', 'EMPTY')
)
SELECT
    DATE '2024-03-01' AS load_date,
    content_id,
    today.rank,
    if(today.rank IS NULL, 0, popularity)::DECIMAL(10, 2) AS popularity,
    if(today.rank IS NULL, 999, coalesce(today.rank - eve.rank, 0)) AS rank_change,
    today.rank IS NOT NULL AND eve.rank IS NULL AS is_new_joiner,
    today.rank IS NULL AS is_leaver,
    id IS NOT NULL AS has_content,
    primary_title
FROM today
FULL JOIN eve USING (content_id)
LEFT JOIN enriched ON id = content_id
