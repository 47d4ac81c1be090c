SELECT 'genre' AS kind, genre_name AS tag_name FROM content_genre
UNION
SELECT 'interest', interest_name FROM content_interest
