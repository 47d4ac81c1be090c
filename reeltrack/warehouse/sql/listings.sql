-- One row per day and title on the list.
SELECT day AS load_date, id AS content_id, max(popularity) AS popularity
FROM dated_snapshots
WHERE day IS NOT NULL
GROUP BY day, id
