SELECT
    content_id,
    popularity,
    (load_date - updated_at::DATE)::INT AS age_days,
    CASE
        WHEN updated_at IS NULL THEN 'missing'
        WHEN status IS NULL THEN 'incomplete'
        WHEN age_days > 30 THEN 'stale'
    END AS reason
FROM listings LEFT JOIN titles USING (content_id)
WHERE load_date = (SELECT today FROM latest_day) AND reason IS NOT NULL
