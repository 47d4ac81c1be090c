-- Titles pass their smallest known id on through their people until none learns of a smaller one.
WITH RECURSIVE labels(content_id, component_id) USING KEY (content_id) AS (
    SELECT content_id, content_id FROM titles
    UNION ALL
    SELECT known.content_id, min(offers.component_id)
    FROM (
        SELECT person_id, min(component_id) AS component_id
        FROM labels JOIN credit_links USING (content_id)
        GROUP BY person_id
    ) offers
    JOIN credit_links USING (person_id)
    JOIN recurring.labels known USING (content_id)
    WHERE offers.component_id < known.component_id
    GROUP BY known.content_id
), sizes AS (
    SELECT component_id, count(DISTINCT content_id) AS component_titles, count(DISTINCT person_id) AS component_people
    FROM labels LEFT JOIN credit_links USING (content_id)
    GROUP BY component_id
)
SELECT content_id, component_id, component_titles, component_people FROM labels JOIN sizes USING (component_id)
