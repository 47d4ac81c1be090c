SELECT genre_name, count(DISTINCT content_id) AS title_count, count(DISTINCT person_id) AS people
FROM genre_links LEFT JOIN credit_links USING (content_id)
GROUP BY genre_name
UNION ALL
SELECT NULL, count(DISTINCT content_id), count(DISTINCT person_id)
FROM titles LEFT JOIN credit_links USING (content_id)
