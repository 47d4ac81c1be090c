SELECT max(load_date) AS today FROM listings
