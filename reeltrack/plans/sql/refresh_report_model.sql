SELECT
    content_id,
    content_type AS type,
    primary_title AS title,
    average_rating AS score,
    vote_count AS total_vote,
    titles.runtime_minutes AS runtime_min,
    content_poster AS poster,
    content_homepage AS homepage,
    status,
    budget,
    revenue,
    language,
    released AS release_date,
    titles.type_display,
    genres,
    top_cast,
    networks_display,
    production_companies,
    runtime_united,
    total_runtime_display,
    overview_short
FROM titles
JOIN title_tag_lists USING (content_id)
JOIN title_top_cast USING (content_id)
JOIN title_top_organisations USING (content_id)
JOIN series_runtime_columns USING (content_id)
JOIN title_display_columns USING (content_id)
