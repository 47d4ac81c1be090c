WITH stays AS (
    SELECT *, load_date - (row_number() OVER (PARTITION BY content_id ORDER BY load_date))::INT AS stay
    FROM ranked_listings
)
SELECT
    content_id,
    (row_number() OVER (PARTITION BY content_id ORDER BY stay))::INT AS streak_no,
    min(load_date) AS first_day,
    max(load_date) AS last_day,
    count(*)::INT AS days_listed,
    min(rank) AS best_rank,
    first(load_date ORDER BY rank, load_date) AS best_rank_day,
    max(popularity) AS peak_popularity,
    max(load_date) = (SELECT today FROM latest_day) AS is_open
FROM stays
GROUP BY content_id, stay
