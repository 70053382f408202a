SELECT msg_offset, msg_partition, id_scale, id_hex,
    first_name AS FIRST_NAME, last_name AS LAST_NAME, email AS EMAIL, phone AS PHONE,
    created_at AS CREATED_AT
FROM typed_rows
WHERE topic = 'envelope_messages' AND place = 'after'
