WITH survivors AS (
    SELECT * FROM checked_batches WHERE reason = 'ok' QUALIFY batch_id = max(batch_id) OVER (PARTITION BY output_key)
)
SELECT
    output_key,
    batch_id,
    position::INT AS record_no,
    item ->> 'id' AS id,
    item ->> 'type' AS type,
    item ->> 'ext_id' AS ext_id,
    (item ->> 'popularity')::DOUBLE AS popularity,
    item ->> 'load_date' AS load_date
FROM survivors, unnest(objects) WITH ORDINALITY AS items(item, position)
