WITH credits AS (
    SELECT person_id, content_id, nullif(lower(trim(person_name, ' ')), '') AS name,
        regexp_full_match(person_id, '[0-9]+') AS is_creator
    FROM content_person WHERE person_id IS NOT NULL
), people AS (
    SELECT person_id, is_creator, list(DISTINCT content_id) AS works, unnest(list(DISTINCT name)) AS name
    FROM credits GROUP BY person_id, is_creator
), links AS (
    SELECT creator.person_id AS creator_id,
        count(DISTINCT other.person_id) AS namesakes,
        count(DISTINCT other.person_id) FILTER (list_has_any(creator.works, other.works)) AS candidates,
        if(candidates = 1, min(other.person_id) FILTER (list_has_any(creator.works, other.works)), creator_id) AS linked
    FROM (SELECT * FROM people WHERE is_creator) creator
    LEFT JOIN (SELECT * FROM people WHERE NOT is_creator) other USING (name)
    GROUP BY creator_id
), counts AS (
    SELECT linked, count(DISTINCT content_id) AS title_count
    FROM (SELECT linked, unnest([creator_id, linked]) AS person_id FROM links) JOIN credits USING (person_id)
    GROUP BY linked
)
SELECT creator_id, linked AS person_id, namesakes, candidates, title_count FROM links JOIN counts USING (linked)
