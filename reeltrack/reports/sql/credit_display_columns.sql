SELECT
    content_id,
    person_id,
    person_name,
    array_to_string(list_transform(
        regexp_extract_all(replace(role_type, '_', ' '), '\pL+|\PL+'), lambda word: upper(word[1]) || lower(word[2:])
    ), '') AS role_display,
    array_to_string(list_filter(character_names, lambda name: name IS NOT NULL), ', ') AS characters,
    order_no
FROM bridge_content_person JOIN dim_person USING (person_id)
