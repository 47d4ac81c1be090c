SELECT person_id, count(*) AS credit_rows FROM content_person WHERE person_id IS NOT NULL GROUP BY person_id
