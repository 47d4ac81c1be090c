WITH entries AS (
    SELECT unnest(json_extract(doc, '$[*]')) AS entry
    FROM answers
    WHERE endpoint IN ('movie_list', 'series_list') AND shape = 'ARRAY'
)
SELECT entry ->> 'id' AS id, entry ->> 'type' AS type, doc ->> 'extId' AS ext_id
FROM entries
LEFT JOIN answers ON endpoint = 'id_map' AND request_key = (entry ->> 'id')
WHERE json_type(entry) <> 'NULL'
