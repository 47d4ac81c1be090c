SELECT load_date, content_id, popularity, if(next_popularity > 0, next_popularity, NULL) AS actual
FROM held_out_listings
WHERE popularity > 0
