SELECT * FROM fact_popularity_backfill WHERE load_date = (SELECT today FROM latest_day)
