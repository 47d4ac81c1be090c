WITH site_pages AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS total FROM (SELECT DISTINCT source, text FROM documents)
),
boilerplate AS (
    SELECT source, trim(line, chr(32) || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM site_pages)
    GROUP BY source, content, total
    HAVING content <> '' AND count(DISTINCT text) >= 5 AND count(DISTINCT text) / total > 0.02
),
filtered AS (
    SELECT doc_id, documents.source, string_split(text, chr(10)) AS lines,
        list_filter(lines, lambda line: list_contains(
            contents, trim(line, chr(32) || chr(9) || chr(11) || chr(12) || chr(13))
        ) IS NOT TRUE) AS staying
    FROM documents LEFT JOIN (SELECT source, list(content) AS contents FROM boilerplate GROUP BY source) sites
        ON documents.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source, if(len(staying) = 0, '', array_to_string(staying, chr(10))) AS text,
    coalesce(len(lines), 0) AS n_lines, coalesce(len(lines) - len(staying), 0) AS n_dropped_lines
FROM filtered
