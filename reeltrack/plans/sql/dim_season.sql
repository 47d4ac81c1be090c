SELECT printf('%s_S%02d', content_id, season_number) AS season_key, *
FROM content_season record
QUALIFY row_number() OVER (PARTITION BY content_id, season_number ORDER BY episode_count DESC NULLS LAST, record) = 1
