-- A title has a row on every day of an unbroken run of days, from its first listing in that run on.
WITH runs AS (
    SELECT load_date, load_date - (row_number() OVER (ORDER BY load_date))::INT AS run FROM listings GROUP BY load_date
), entries AS (
    SELECT run, content_id, min(load_date) AS entered FROM listings JOIN runs USING (load_date) GROUP BY ALL
), slots AS (
    SELECT load_date, content_id FROM entries JOIN runs USING (run) WHERE load_date >= entered
)
SELECT
    slots.load_date,
    slots.content_id,
    today.rank,
    if(today.rank IS NULL, 0, today.popularity)::DECIMAL(10, 2) AS popularity,
    if(today.rank IS NULL, 999, coalesce(today.rank - eve.rank, 0)) AS rank_change,
    today.rank IS NOT NULL AND eve.rank IS NULL AS is_new_joiner,
    today.rank IS NULL AS is_leaver
FROM slots
LEFT JOIN ranked_listings today ON today.content_id = slots.content_id AND today.load_date = slots.load_date
LEFT JOIN ranked_listings eve ON eve.content_id = slots.content_id AND eve.load_date = slots.load_date - 1
