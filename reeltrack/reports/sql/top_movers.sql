SELECT
    load_date,
    if(rank_change < 0, 'up', 'down') AS direction,
    (row_number() OVER (PARTITION BY load_date, rank_change < 0 ORDER BY abs(rank_change) DESC, rank))::INT AS position,
    content_id,
    primary_title,
    rank,
    rank_change
FROM fact_popularity_backfill LEFT JOIN titles USING (content_id)
WHERE rank_change <> 0 AND NOT is_leaver
QUALIFY position <= 10
