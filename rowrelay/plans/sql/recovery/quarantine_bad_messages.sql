SELECT DISTINCT msg_offset, msg_partition,
    CASE WHEN msg_value IS NULL THEN 'tombstone'
         WHEN doc IS NULL THEN 'malformed'
         WHEN json_type(obj) IS DISTINCT FROM 'OBJECT' THEN 'wrong_shape'
         WHEN id_numeric IS NULL THEN 'bad_key'
         WHEN created_at IS NULL AND json_type(obj, '$.CREATED_AT') != 'NULL'
           OR __source_ts_ms IS NULL AND json_type(obj, '$.__source_ts_ms') != 'NULL'
               THEN 'bad_field'
    END AS reason,
    octet_length(msg_value) AS value_bytes
FROM wrapped_events
WHERE reason IS NOT NULL
