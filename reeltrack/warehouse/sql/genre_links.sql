SELECT content_id, tag_name AS genre_name FROM bridge_content_tags WHERE kind = 'genre'
