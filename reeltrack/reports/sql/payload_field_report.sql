WITH present AS (
    SELECT endpoint, unnest(list_distinct(json_keys(try_cast(body AS JSON)))) AS field, 1 AS seen
    FROM api_responses
    WHERE status = 200
), fields_read AS (
    SELECT 'id_map' AS endpoint, 'extId' AS field
    UNION ALL SELECT 'season', 'episodes'
    UNION ALL SELECT 'title', unnest([
        'primaryTitle', 'originalTitle', 'releaseDate', 'trailer', 'runtimeMinutes', 'primaryImage', 'averageRating',
        'numVotes', 'genres', 'interests', 'directors', 'cast', 'episodes'
    ])
    UNION ALL SELECT 'detail', unnest([
        'homepage', 'overview', 'original_language', 'status', 'tagline', 'budget', 'revenue', 'popularity',
        'production_companies', 'networks', 'created_by', 'seasons'
    ])
)
SELECT endpoint, field, count(seen) AS bodies, count(fields_read.field) > 0 AS is_read
FROM present FULL JOIN fields_read USING (endpoint, field)
GROUP BY endpoint, field
