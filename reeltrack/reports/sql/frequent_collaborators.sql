WITH directors AS (
    SELECT DISTINCT content_id, person_id AS director_id FROM content_person WHERE lower(role_type) = 'director'
), actors AS (
    SELECT DISTINCT content_id, person_id AS actor_id FROM content_person WHERE lower(role_type) IN ('actor', 'actress')
)
SELECT director_id, actor_id, count(*) AS shared_titles, avg(average_rating) AS avg_rating
FROM directors
JOIN actors USING (content_id)
JOIN titles USING (content_id)
WHERE director_id <> actor_id
GROUP BY director_id, actor_id
HAVING count(*) >= 2
