WITH RECURSIVE both_ways AS (
    SELECT 'title' AS kind, content_id AS node_id, 'person' AS other_kind, person_id AS other_id FROM credit_links
    UNION ALL
    SELECT 'person', person_id, 'title', content_id FROM credit_links
), nodes AS (
    SELECT kind, node_id, count(*) AS degree, 1 / count(*) OVER () AS even_share FROM both_ways GROUP BY kind, node_id
), scores(iteration, kind, node_id, degree, even_share, score) AS (
    SELECT 0, *, even_share FROM nodes
    UNION ALL
    SELECT iteration + 1, other_kind, other_id, count(*), even_share, 0.15 * even_share + 0.85 * sum(score / degree)
    FROM scores JOIN both_ways USING (kind, node_id)
    WHERE iteration < 20
    GROUP BY iteration, other_kind, other_id, even_share
)
SELECT kind, node_id, degree, score FROM scores WHERE iteration = 20
