SELECT *, (row_number() OVER (PARTITION BY load_date ORDER BY popularity DESC NULLS LAST, content_id))::INT AS rank
FROM listings
