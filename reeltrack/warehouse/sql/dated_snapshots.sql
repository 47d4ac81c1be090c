-- Every snapshot row with its day, null if it has none, and its popularity as a decimal, null if that doesn't fit.
SELECT
    try_cast(regexp_extract(load_date, '^\d{4}-\d{2}-\d{2}') AS DATE) AS day,
    id,
    load_date AS run_start,
    popularity AS raw_popularity,
    try_cast(popularity::VARCHAR AS DECIMAL(10, 2)) AS popularity
FROM stg_popularity
