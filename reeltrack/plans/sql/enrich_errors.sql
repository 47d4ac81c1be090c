SELECT coalesce(nullif(content_id, ''), 'UNKNOWN') AS content_id, error FROM matched_ids WHERE error IS NOT NULL
