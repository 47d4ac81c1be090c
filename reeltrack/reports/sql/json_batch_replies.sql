SELECT
    batch_id,
    CASE reason WHEN 'ok' THEN 200 WHEN 'malformed_json' THEN 500 ELSE 400 END AS status_code,
    reason,
    if(reason = 'ok', len(objects), NULL)::INT AS record_count,
    reason = 'ok' AND batch_id < max(batch_id) OVER (PARTITION BY output_key, reason) AS replaced
FROM checked_batches
