WITH seasons AS (
    SELECT content_id, season_number, max(episode_count) AS announced, true AS is_known FROM content_season GROUP BY ALL
), episodes AS (
    SELECT content_id, season_number, count(DISTINCT episode_number) AS numbers FROM content_episode GROUP BY ALL
)
SELECT
    content_id,
    season_number,
    announced,
    coalesce(numbers, 0) AS loaded,
    CASE
        WHEN is_known IS NULL THEN 'no_season'
        WHEN loaded = 0 AND announced IS DISTINCT FROM 0 THEN 'no_episodes'
        WHEN announced IS NULL THEN 'count_unknown'
        WHEN loaded < announced THEN 'too_few'
        WHEN loaded > announced THEN 'too_many'
    END AS problem
FROM seasons FULL JOIN episodes USING (content_id, season_number)
WHERE season_number IS NOT NULL AND problem IS NOT NULL
