SELECT
    today.load_date,
    today.content_id,
    strftime(today.load_date, '%b %d') AS month_day,
    today.popularity,
    today.popularity - max(recent.popularity) FILTER (recent.load_date = today.load_date - 1) AS day_change,
    count(*)::INT AS days_in_window,
    avg(recent.popularity) AS avg_7_days
FROM listings today
JOIN listings recent ON recent.content_id = today.content_id AND today.load_date - recent.load_date BETWEEN 0 AND 6
GROUP BY today.load_date, today.content_id, today.popularity
