SELECT load_date, fact.content_id, rank, popularity, is_leaver,
    CASE
        WHEN version_no IS NOT NULL THEN 'found'
        WHEN fact.content_id IN (SELECT content_id FROM content_detail) THEN 'not_yet_known'
        ELSE 'unknown'
    END AS version_state,
    version_no, status, average_rating, budget, revenue
FROM fact_popularity_backfill fact
LEFT JOIN dim_content_history history ON history.content_id = fact.content_id AND valid_from::DATE <= load_date
QUALIFY row_number() OVER (PARTITION BY load_date, fact.content_id ORDER BY version_no DESC) = 1
