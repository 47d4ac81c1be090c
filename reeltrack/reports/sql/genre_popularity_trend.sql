WITH with_day_total AS (
    SELECT *, sum(popularity) OVER (PARTITION BY load_date) AS day_total FROM listings
)
SELECT
    load_date,
    genre_name,
    count(*) AS listed_titles,
    sum(l.popularity)::DECIMAL(20, 2) AS popularity,
    sum(l.popularity)::DOUBLE / nullif(day_total, 0) AS share
FROM with_day_total l LEFT JOIN genre_links USING (content_id)
GROUP BY load_date, genre_name, day_total
