WITH seasons AS (
    SELECT *, try_cast(regexp_extract(air_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS aired FROM dim_season
)
SELECT
    content_id,
    season_number,
    name,
    aired AS air_date,
    strftime(aired, '%d-%m-%Y') AS air_date_display,
    if(length(overview) >= 300, left(overview, 300) || '..', overview) AS overview_short
FROM seasons
