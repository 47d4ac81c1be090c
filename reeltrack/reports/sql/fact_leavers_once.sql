WITH next_listings AS (
    SELECT *, lead(load_date) OVER (PARTITION BY content_id ORDER BY load_date) AS returned_on, load_date + 1 AS day
    FROM ranked_listings
)
SELECT
    day AS load_date,
    content_id,
    rank AS last_rank,
    popularity AS last_popularity,
    returned_on,
    (returned_on - day)::INT AS days_away
FROM next_listings
WHERE day IN (SELECT load_date FROM listings) AND returned_on IS DISTINCT FROM day
