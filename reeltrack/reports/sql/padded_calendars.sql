WITH dates AS (
    SELECT 'release' AS date_role, released AS calendar_date FROM titles
    UNION ALL SELECT 'created', created_at::DATE FROM titles
    UNION ALL SELECT 'updated', updated_at::DATE FROM titles
    UNION ALL SELECT 'season_air', air_date FROM season_display_columns
    UNION ALL SELECT 'episode_air', aired FROM dated_episodes
), calendars AS (
    SELECT date_role, unnest(generate_series(
        make_date(year(min(calendar_date)), 1, 1), make_date(year(max(calendar_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM dates
    GROUP BY date_role
)
SELECT
    date_role,
    calendar_date,
    year(calendar_date)::INT AS year,
    quarter(calendar_date)::INT AS quarter_no,
    'Qtr ' || quarter(calendar_date) AS quarter,
    month(calendar_date)::INT AS month_no,
    monthname(calendar_date) AS month,
    day(calendar_date)::INT AS day,
    count(dates.date_role) AS row_count
FROM calendars LEFT JOIN dates USING (date_role, calendar_date)
GROUP BY date_role, calendar_date
