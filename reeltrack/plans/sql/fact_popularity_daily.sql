SELECT * FROM fact_today
