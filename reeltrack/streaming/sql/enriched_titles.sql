SELECT DISTINCT
    content_id,
    ext_id,
    title ->> 'primaryTitle' AS primary_title,
    (title ->> 'numVotes')::INT AS vote_count,
    coalesce(len(json_keys(detail)) > 0, false) AS has_detail,
    detail ->> 'status' AS status,
    (detail ->> 'revenue')::BIGINT AS revenue,
    (detail ->> 'popularity')::DOUBLE AS popularity
FROM accepted_ids
