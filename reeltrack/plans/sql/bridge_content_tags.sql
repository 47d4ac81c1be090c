WITH links AS (
    SELECT 'genre' AS kind, content_id, genre_name AS tag_name FROM content_genre
    UNION
    SELECT 'interest', content_id, interest_name FROM content_interest
)
SELECT * FROM links SEMI JOIN content_detail USING (content_id) WHERE tag_name IS NOT NULL
