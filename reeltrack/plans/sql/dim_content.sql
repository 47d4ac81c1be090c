SELECT * FROM content_detail record
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY updated_at DESC, record) = 1
