WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(lower_words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(lower_words) - 3, 2))) AS start FROM document_words)
    WHERE len(lower_words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
