WITH days AS (
    SELECT *, load_date = min(load_date) OVER in_time AS is_first, lag(rank) OVER in_time AS rank_before
    FROM fact_popularity_backfill
    WINDOW in_time AS (PARTITION BY content_id ORDER BY load_date)
)
SELECT
    load_date,
    count(rank) AS listed,
    count(*) FILTER (is_first) AS first_timers,
    count(*) FILTER (is_new_joiner AND NOT is_first) AS returners,
    count(rank) FILTER (rank_change < 0) AS risers,
    count(rank) FILTER (rank_change > 0) AS fallers,
    count(rank) FILTER (rank_change = 0 AND NOT is_new_joiner) AS unchanged,
    count(rank_before) FILTER (is_leaver) AS dropped,
    count(*) FILTER (is_leaver) AS carried_leavers
FROM days
GROUP BY load_date
