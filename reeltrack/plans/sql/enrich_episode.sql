WITH aired AS (
    SELECT
        content_id,
        (season ->> 'season_number')::INT AS season_number,
        unnest(json_extract(doc, '$.episodes[*]')) AS episode
    FROM announced_seasons
    JOIN answers ON endpoint = 'season' AND request_key = ext_id || '/season/' || (season ->> 'season_number')
), first_matches AS (
    SELECT content_id, rated
    FROM accepted_ids, unnest(json_extract(title, '$.episodes[*]')) WITH ORDINALITY AS episodes(rated, position)
    QUALIFY row_number() OVER (
        PARTITION BY content_id, rated ->> 'seasonNumber', rated ->> 'episodeNumber' ORDER BY position
    ) = 1
)
SELECT
    aired.content_id,
    season_number,
    (episode ->> 'episode_number')::INT AS episode_number,
    rated ->> 'primaryTitle' AS primary_title,
    rated ->> 'originalTitle' AS original_title,
    (rated ->> 'runtimeMinutes')::INT AS runtime_minutes,
    try_cast(rated ->> 'averageRating' AS DOUBLE) AS average_rating,
    (rated ->> 'numVotes')::INT AS vote_count,
    'https://image.example/t/p/w92' || nullif(episode ->> 'still_path', '') AS still_path,
    episode ->> 'episode_type' AS episode_type,
    episode ->> 'air_date' AS air_date
FROM aired
LEFT JOIN first_matches
    ON first_matches.content_id = aired.content_id
    AND (rated ->> 'seasonNumber')::INT = season_number
    AND (rated ->> 'episodeNumber') IS NOT DISTINCT FROM (episode ->> 'episode_number')
