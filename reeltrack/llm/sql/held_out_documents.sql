-- The CRC-32 of each id's digits, one bit at a time.
WITH RECURSIVE crc(doc_id, bits, state) AS (
    SELECT doc_id, 0, 4294967295 FROM documents
    UNION ALL
    SELECT doc_id, bits + 1,
        xor(state >> 1, 3988292384 * (xor(state, ascii((doc_id::VARCHAR)[bits // 8 + 1]) >> (bits % 8)) & 1))
    FROM crc WHERE bits < 8 * length(doc_id::VARCHAR)
)
SELECT doc_id, xor(arg_max(state, bits), 4294967295) % 7 = 2 AS held_out FROM crc GROUP BY doc_id
