SELECT content_id, ext_id, unnest(json_extract(detail, '$.seasons[*]')) AS season
FROM accepted_ids
WHERE type = 'tvSeries'
