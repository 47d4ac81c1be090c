SELECT
    content_id,
    person ->> 'id' AS person_id,
    person ->> 'fullName' AS person_name,
    person ->> 'url' AS person_homepage,
    person ->> 'primaryImage' AS person_poster,
    person ->> 'job' AS role_type,
    coalesce(person ->> '$.characters[*]', []) AS character_names,
    position::INT AS order_no
FROM accepted_ids, unnest(json_extract(title, '$.cast[*]')) WITH ORDINALITY AS people(person, position)
UNION ALL
SELECT content_id, person ->> 'id', person ->> 'fullName', person ->> 'url', NULL, 'director', NULL, NULL
FROM accepted_ids, unnest(json_extract(title, '$.directors[*]')) AS people(person)
UNION ALL
SELECT content_id, person ->> 'id', person ->> 'name', NULL, NULL, 'creator', NULL, position::INT
FROM accepted_ids, unnest(json_extract(detail, '$.created_by[*]')) WITH ORDINALITY AS people(person, position)
