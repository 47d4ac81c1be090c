WITH upcoming AS (
    SELECT content_id, released, today, date_diff('month', today, released) - (day(released) < day(today))::INT AS m
    FROM titles JOIN latest_day ON released >= today
)
SELECT
    content_id,
    released AS release_date,
    (m // 12)::INT AS years_left,
    (m % 12)::INT AS months_left,
    (released - (today + to_months(m::INT))::DATE)::INT AS days_left,
    if(released = today, 'Same Day', concat_ws(
        ' ', nullif(years_left, 0) || ' yrs', nullif(months_left, 0) || ' mths', nullif(days_left, 0) || ' days'
    )) AS countdown
FROM upcoming
