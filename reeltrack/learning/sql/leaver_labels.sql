SELECT
    load_date,
    content_id,
    if(load_date + 1 IN (SELECT load_date FROM listings), NOT is_listed_next, NULL) AS did_leave
FROM held_out_listings
