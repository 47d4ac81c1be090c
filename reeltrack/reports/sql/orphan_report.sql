WITH children AS (
    SELECT 'stg_popularity' AS table_name, id AS content_id, id IS NULL AS null_key FROM stg_popularity
    UNION ALL SELECT 'content_person', content_id, person_id IS NULL FROM content_person
    UNION ALL SELECT 'content_genre', content_id, genre_name IS NULL FROM content_genre
    UNION ALL SELECT 'content_interest', content_id, interest_name IS NULL FROM content_interest
    UNION ALL SELECT 'content_production', content_id, company_id IS NULL FROM content_production
    UNION ALL SELECT 'content_network', content_id, network_id IS NULL FROM content_network
    UNION ALL SELECT 'content_season', content_id, season_number IS NULL FROM content_season
    UNION ALL SELECT 'content_episode', content_id, season_number IS NULL OR episode_number IS NULL FROM content_episode
), checked AS (
    SELECT *, content_id NOT IN (SELECT content_id FROM content_detail) AS is_orphan FROM children
), every_table AS (
    SELECT unnest([
        'stg_popularity', 'content_person', 'content_genre', 'content_interest',
        'content_production', 'content_network', 'content_season', 'content_episode'
    ]) AS table_name
)
SELECT
    table_name,
    count(null_key) AS row_count,
    count(*) FILTER (is_orphan) AS orphan_rows,
    count(DISTINCT content_id) FILTER (is_orphan) AS orphan_titles,
    count(*) FILTER (null_key) AS null_key_rows
FROM every_table LEFT JOIN checked USING (table_name)
GROUP BY table_name
