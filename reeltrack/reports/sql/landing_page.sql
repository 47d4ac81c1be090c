SELECT
    type_display,
    (rank() OVER (PARTITION BY type_display ORDER BY coalesce(popularity, 0) DESC))::INT AS type_rank,
    content_id,
    primary_title,
    rank AS overall_rank,
    popularity,
    if(rank_change <> 0, printf('%+d', -rank_change), '') AS change_display,
    average_rating,
    genres
FROM fact_today
JOIN titles USING (content_id)
JOIN title_tag_lists USING (content_id)
WHERE NOT is_leaver
QUALIFY type_rank <= 10
