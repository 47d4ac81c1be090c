WITH starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS start FROM document_words),
repeated AS (SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, words[start:start + 2]) > 1),
covered AS (SELECT DISTINCT doc_id, unnest([start, start + 1, start + 2]) FROM repeated),
repeats AS (SELECT doc_id, count(*) AS n FROM covered GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM document_words
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
