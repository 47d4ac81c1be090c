SELECT 'dim_content' AS table_name, count(*) AS row_count FROM dim_content
UNION ALL SELECT 'dim_person', count(*) FROM dim_person
UNION ALL SELECT 'dim_genre', count(*) FROM dim_tags WHERE kind = 'genre'
UNION ALL SELECT 'dim_interest', count(*) FROM dim_tags WHERE kind = 'interest'
UNION ALL SELECT 'dim_production_company', count(*) FROM dim_organisations WHERE kind = 'company'
UNION ALL SELECT 'dim_network', count(*) FROM dim_organisations WHERE kind = 'network'
UNION ALL SELECT 'dim_season', count(*) FROM dim_season
UNION ALL SELECT 'dim_episode', count(*) FROM dim_episode
UNION ALL SELECT 'bridge_content_person', count(*) FROM bridge_content_person
UNION ALL SELECT 'bridge_content_genre', count(*) FROM bridge_content_tags WHERE kind = 'genre'
UNION ALL SELECT 'bridge_content_interest', count(*) FROM bridge_content_tags WHERE kind = 'interest'
UNION ALL SELECT 'bridge_content_company', count(*) FROM bridge_content_organisations WHERE kind = 'company'
UNION ALL SELECT 'bridge_content_network', count(*) FROM bridge_content_organisations WHERE kind = 'network'
