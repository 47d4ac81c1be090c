SELECT
    content_id,
    (season ->> 'season_number')::INT AS season_number,
    season ->> 'air_date' AS air_date,
    (season ->> 'episode_count')::INT AS episode_count,
    season ->> 'name' AS name,
    season ->> 'overview' AS overview,
    'https://image.example/t/p/w92' || nullif(season ->> 'poster_path', '') AS poster_path
FROM announced_seasons
