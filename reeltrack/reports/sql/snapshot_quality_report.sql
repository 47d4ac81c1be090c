WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated_snapshots
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY day, id) AS copies FROM dated_snapshots
)
SELECT
    day AS snapshot_day,
    count(id) AS row_count,
    count(DISTINCT run_start) AS run_count,
    count(DISTINCT id) AS id_count,
    count(DISTINCT id) FILTER (copies > 1) AS repeated_ids,
    count(id) - count(raw_popularity) AS null_popularity,
    count(raw_popularity) - count(popularity) AS unfit_popularity,
    count(id) = 0 AS is_missed
FROM calendar FULL JOIN counted USING (day)
GROUP BY day
