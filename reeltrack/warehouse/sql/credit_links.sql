-- Who worked on what, in any role.
SELECT DISTINCT content_id, person_id FROM bridge_content_person
