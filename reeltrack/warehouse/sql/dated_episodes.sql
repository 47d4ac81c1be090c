SELECT *, try_cast(regexp_extract(air_date, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS aired FROM dim_episode
