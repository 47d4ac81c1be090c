-- The listings of the latest day and the week before it, with what became of them the next day.
SELECT today.*, morrow.load_date IS NOT NULL AS is_listed_next, morrow.popularity AS next_popularity
FROM listings today
LEFT JOIN listings morrow ON morrow.content_id = today.content_id AND morrow.load_date = today.load_date + 1
WHERE today.load_date >= (SELECT max(load_date) - 7 FROM listings)
