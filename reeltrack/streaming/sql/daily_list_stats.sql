WITH arrived AS (
    SELECT day AS load_date, count(*) AS rows_seen FROM dated_snapshots GROUP BY day
)
SELECT
    load_date,
    rows_seen,
    count(*) AS listed_titles,
    sum(popularity)::DECIMAL(20, 2) AS total_popularity,
    max(popularity) AS max_popularity,
    min(popularity) AS min_popularity
FROM listings JOIN arrived USING (load_date)
GROUP BY load_date, rows_seen
