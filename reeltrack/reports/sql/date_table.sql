WITH calendar AS (
    SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS calendar_date
)
SELECT
    calendar_date,
    year(calendar_date)::INT AS year,
    month(calendar_date)::INT AS month,
    strftime(calendar_date, '%B') AS month_name,
    strftime(calendar_date, '%b') AS month_name_short,
    strftime(calendar_date, '%b %d') AS month_day,
    (dayofweek(calendar_date) + 1)::INT AS day_of_week,
    strftime(calendar_date, '%a') AS day_name_short,
    count(content_id) AS listed_titles
FROM calendar LEFT JOIN listings ON load_date = calendar_date
GROUP BY calendar_date
