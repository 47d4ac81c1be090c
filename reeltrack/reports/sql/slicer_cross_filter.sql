WITH aired AS (
    SELECT org_id AS network_id, content_id
    FROM bridge_content_organisations JOIN titles USING (content_id)
    WHERE kind = 'network'
        AND language = 'EN'
        AND content_id IN (SELECT content_id FROM content_genre WHERE genre_name IN ('Drama', 'Crime'))
        AND content_id IN (SELECT content_id FROM listings JOIN latest_day ON load_date > today - 7)
), episodes AS (
    SELECT
        network_id,
        count(DISTINCT content_id) AS title_count,
        count(season_number) AS episode_count,
        sum(runtime_minutes)::BIGINT AS total_runtime
    FROM aired LEFT JOIN series_episodes USING (content_id)
    GROUP BY network_id
), people AS (
    SELECT network_id, count(DISTINCT person_id) AS person_count
    FROM aired LEFT JOIN content_person USING (content_id)
    GROUP BY network_id
)
SELECT * FROM episodes JOIN people USING (network_id)
