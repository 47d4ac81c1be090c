WITH episodes AS (
    SELECT *, max(season_number) OVER (PARTITION BY content_id) AS last_season FROM dated_episodes
), seasons AS (
    SELECT content_id, season_number, status FROM dim_season JOIN titles USING (content_id)
)
SELECT
    content_id,
    season_number,
    episode_number,
    CASE
        WHEN episode_type IS NULL THEN '-'
        WHEN lower(episode_type) = 'standard' THEN 'Normal'
        WHEN lower(episode_type) = 'mid_season' THEN 'Mid-Season'
        WHEN lower(episode_type) = 'finale'
            THEN if(lower(status) = 'ended' AND season_number = last_season, 'Final', 'Season Final')
    END AS type_display,
    coalesce(regexp_replace(printf('%dh %dm', runtime_minutes // 60, runtime_minutes % 60), '^0h | 0m$', ''), '-')
        AS runtime_display,
    aired AS air_date
FROM episodes LEFT JOIN seasons USING (content_id, season_number)
