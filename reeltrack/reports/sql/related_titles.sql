WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS people FROM credit_links
)
SELECT
    a.content_id AS content_id_a,
    b.content_id AS content_id_b,
    count(*) AS shared_people,
    count(*) / (a.people + b.people - count(*)) AS similarity
FROM links a JOIN links b ON a.person_id = b.person_id AND a.content_id < b.content_id
GROUP BY a.content_id, b.content_id, a.people, b.people
HAVING similarity >= 0.5
