SELECT load_date, list(popularity ORDER BY popularity) AS ascending
FROM listings
WHERE popularity IS NOT NULL
GROUP BY load_date
