SELECT 'content_detail' AS table_name, count(*) AS row_count, count(DISTINCT content_id) AS title_count
FROM enrich_detail
UNION ALL SELECT 'content_person', count(*), count(DISTINCT content_id) FROM enrich_person
UNION ALL SELECT 'content_genre', count(*), count(DISTINCT content_id) FROM enrich_tags WHERE kind = 'genre'
UNION ALL SELECT 'content_interest', count(*), count(DISTINCT content_id) FROM enrich_tags WHERE kind = 'interest'
UNION ALL SELECT 'content_season', count(*), count(DISTINCT content_id) FROM enrich_season
UNION ALL SELECT 'content_episode', count(*), count(DISTINCT content_id) FROM enrich_episode
UNION ALL SELECT 'content_error', count(*), count(DISTINCT content_id) FROM enrich_errors
UNION ALL
SELECT 'content_production', count(*), count(DISTINCT content_id) FROM enrich_organisations WHERE kind = 'company'
UNION ALL
SELECT 'content_network', count(*), count(DISTINCT content_id) FROM enrich_organisations WHERE kind = 'network'
