SELECT
    content_id,
    type AS content_type,
    title ->> 'primaryTitle' AS primary_title,
    title ->> 'originalTitle' AS original_title,
    title ->> 'releaseDate' AS release_date,
    title ->> 'trailer' AS trailer,
    (title ->> 'runtimeMinutes')::INT AS runtime_minutes,
    title ->> 'primaryImage' AS content_poster,
    try_cast(title ->> 'averageRating' AS DOUBLE) AS average_rating,
    (title ->> 'numVotes')::INT AS vote_count,
    detail ->> 'homepage' AS content_homepage,
    detail ->> 'overview' AS overview,
    detail ->> 'original_language' AS original_language,
    detail ->> 'status' AS status,
    detail ->> 'tagline' AS tagline,
    (detail ->> 'budget')::BIGINT AS budget,
    (detail ->> 'revenue')::BIGINT AS revenue,
    TIMESTAMP '2024-03-01 06:00:00' AS created_at,
    TIMESTAMP '2024-03-01 06:00:00' AS updated_at
FROM accepted_ids
