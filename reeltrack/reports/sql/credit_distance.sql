WITH RECURSIVE people AS (
    SELECT person_id, count(*) AS title_count FROM credit_links GROUP BY person_id
), reached(person_id, distance) USING KEY (person_id) AS (
    (SELECT person_id, 0 FROM people ORDER BY title_count DESC, person_id LIMIT 1)
    UNION ALL
    SELECT DISTINCT person_id, distance + 1
    FROM (SELECT DISTINCT content_id, distance FROM reached JOIN credit_links USING (person_id))
    JOIN credit_links USING (content_id)
    WHERE person_id NOT IN (SELECT person_id FROM recurring.reached)
)
SELECT person_id, distance, title_count FROM people LEFT JOIN reached USING (person_id)
