WITH items AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words, least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0
),
texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words,
        unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM documents
),
wanted AS (
    SELECT DISTINCT item_id, array_to_string(words[start:start + width - 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items)
),
present AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + width - 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM texts)
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM wanted) JOIN present USING (shingle)
GROUP BY doc_id, item_id, item_shingles HAVING 100 * count(*) >= 75 * item_shingles
