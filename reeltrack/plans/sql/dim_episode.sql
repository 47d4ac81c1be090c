SELECT
    printf('%s_S%02d_E%02d', content_id, season_number, episode_number) AS episode_key,
    printf('%s_S%02d', content_id, season_number) AS season_key,
    *
FROM content_episode record
QUALIFY row_number() OVER (
    PARTITION BY content_id, season_number, episode_number ORDER BY vote_count DESC NULLS LAST, record
) = 1
