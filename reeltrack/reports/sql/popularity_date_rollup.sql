WITH listed AS (
    SELECT
        *,
        year(load_date)::INT AS year,
        quarter(load_date)::INT AS quarter_no,
        month(load_date)::INT AS month_no,
        day(load_date)::INT AS day
    FROM fact_popularity_backfill
    WHERE NOT is_leaver
)
SELECT
    ['day', 'month', 'quarter', 'year', 'all'][1 + bit_count(grouping(year, quarter_no, month_no, day))] AS level,
    year,
    quarter_no,
    month_no,
    day,
    count(*) AS listings,
    count(DISTINCT content_id) AS titles,
    count(*) FILTER (is_new_joiner) AS joiners,
    sum(popularity)::DECIMAL(20, 2) AS total_popularity,
    max(popularity) AS max_popularity
FROM listed
GROUP BY ROLLUP (year, quarter_no, month_no, day)
