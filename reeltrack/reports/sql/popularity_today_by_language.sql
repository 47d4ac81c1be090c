SELECT
    language,
    load_date AS latest_date,
    count(*) AS listed_titles,
    sum(popularity)::DECIMAL(20, 2) AS popularity_today,
    max(max(popularity)) OVER () AS max_popularity,
    min(min(popularity)) OVER () AS min_popularity
FROM listings LEFT JOIN titles USING (content_id)
WHERE load_date = (SELECT today FROM latest_day)
GROUP BY language, load_date
