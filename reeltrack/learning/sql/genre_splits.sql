SELECT
    content_id,
    CASE
        WHEN content_id NOT IN (SELECT content_id FROM genre_links WHERE genre_name <> '') THEN 'untagged'
        WHEN released >= DATE '2022-01-01' THEN 'test'
        ELSE 'train'
    END AS split
FROM titles
WHERE overview <> ''
