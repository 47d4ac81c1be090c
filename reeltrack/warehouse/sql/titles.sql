-- The title dimension with its typed release date, report type and language. DuckDB alone wouldn't turn ß into SS.
SELECT
    *,
    try_cast(regexp_extract(release_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS released,
    if(lower(content_type) LIKE '%movie%', 'Movie', 'TV-Series') AS type_display,
    upper(replace(original_language, 'ß', 'ss')) AS language
FROM dim_content
