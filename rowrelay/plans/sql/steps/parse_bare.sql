SELECT msg_offset, msg_partition, id_scale, id_hex,
    first_name AS FIRST_NAME, last_name AS LAST_NAME, email AS EMAIL, phone AS PHONE,
    created_at AS CREATED_AT, __op, __table, __source_ts_ms, __deleted
FROM typed_rows
WHERE topic = 'bare_messages' AND place = 'top'
