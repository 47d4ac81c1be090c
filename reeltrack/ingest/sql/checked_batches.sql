-- Every batch with its flattened records and its outcome.
WITH parsed AS (
    SELECT batch_id, output_key, try_cast(coalesce(records, '[]') AS JSON) AS doc FROM record_batches
), flattened AS (
    SELECT *, list_filter(
        flatten(list_transform(
            json_extract(doc, '$[*]'), lambda item: if(json_type(item) = 'ARRAY', json_extract(item, '$[*]'), [item])
        )),
        lambda item: json_type(item) = 'OBJECT'
    ) AS objects
    FROM parsed
)
SELECT
    batch_id,
    output_key,
    objects,
    CASE
        WHEN coalesce(output_key, '') = '' THEN 'output_key_required'
        WHEN json_type(doc) IS DISTINCT FROM 'ARRAY' THEN 'malformed_json'
        WHEN len(objects) = 0 THEN 'no_records'
        ELSE 'ok'
    END AS reason
FROM flattened
