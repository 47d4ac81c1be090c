SELECT day, list(id) AS ids FROM dated_snapshots WHERE day IS NOT NULL GROUP BY day
