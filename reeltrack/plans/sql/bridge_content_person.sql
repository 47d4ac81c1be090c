SELECT DISTINCT content_id, person_id, role_type, character_names, order_no
FROM content_person SEMI JOIN content_detail USING (content_id)
WHERE person_id IS NOT NULL
