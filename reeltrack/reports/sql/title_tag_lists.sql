SELECT
    content_id,
    string_agg(tag_name, ', ' ORDER BY tag_name) FILTER (kind = 'genre') AS genres,
    string_agg(tag_name, ', ' ORDER BY tag_name) FILTER (kind = 'interest') AS sub_genres
FROM titles LEFT JOIN bridge_content_tags USING (content_id)
GROUP BY content_id
