WITH works AS (
    SELECT *, row_number() OVER (
        PARTITION BY person_id ORDER BY primary_title IS NULL, vote_count DESC NULLS LAST, content_id
    ) AS place
    FROM credit_links JOIN titles USING (content_id)
)
SELECT
    person_id,
    person_name,
    count(*) AS title_count,
    avg(average_rating) AS avg_rating,
    year(min(released))::INT AS first_year,
    year(max(released))::INT AS last_year,
    string_agg(primary_title, ', ' ORDER BY place) FILTER (place <= 3) AS known_for
FROM works JOIN dim_person USING (person_id)
GROUP BY person_id, person_name
