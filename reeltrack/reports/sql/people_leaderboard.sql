WITH credits AS (
    SELECT DISTINCT
        if(lower(role_type) IN ('actor', 'actress'), 'cast', lower(role_type)) AS role_group, person_id, content_id
    FROM bridge_content_person
    WHERE lower(role_type) IN ('actor', 'actress', 'director', 'creator')
), people AS (
    SELECT role_group, person_id, count(*) AS title_count, sum(coalesce(popularity, 0))::DECIMAL(20, 2) AS total
    FROM credits JOIN listings USING (content_id)
    WHERE load_date = (SELECT today FROM latest_day)
    GROUP BY ALL
)
SELECT
    role_group,
    (row_number() OVER (PARTITION BY role_group ORDER BY total DESC, person_id))::INT AS position,
    person_id,
    person_name,
    title_count,
    total AS popularity_today
FROM people JOIN dim_person USING (person_id)
QUALIFY position <= 100
