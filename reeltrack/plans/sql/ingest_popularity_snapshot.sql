SELECT id, type, ext_id, (doc ->> 'popularity')::DOUBLE AS popularity, '2024-03-01T06:00:00.000Z' AS load_date
FROM content_ids
JOIN answers ON endpoint = 'detail' AND request_key = ext_id
WHERE id <> '' AND shape = 'OBJECT'
