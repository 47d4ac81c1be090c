SELECT person_id, person_name, person_homepage, person_poster
FROM content_person
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY person_name, person_homepage, person_poster) = 1
