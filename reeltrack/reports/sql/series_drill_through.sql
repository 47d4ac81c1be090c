WITH longest AS (
    SELECT content_id, titles.primary_title AS series_title
    FROM titles JOIN series_episodes USING (content_id)
    GROUP BY content_id, series_title
    ORDER BY count(*) DESC, content_id
    LIMIT 1
)
SELECT
    content_id,
    series_title,
    (row_number() OVER (ORDER BY season_number, episode_number NULLS LAST))::INT AS position,
    season_number,
    name AS season_name,
    episode_number,
    primary_title AS episode_title,
    average_rating,
    count(*) OVER season AS season_episodes,
    (sum(runtime_minutes) OVER season)::BIGINT AS season_runtime,
    avg(average_rating) OVER season AS season_score
FROM longest
JOIN series_episodes USING (content_id)
JOIN dim_season USING (content_id, season_number)
WINDOW season AS (PARTITION BY season_number)
