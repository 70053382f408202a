SELECT msg_offset, msg_partition, obj ->> '$.ID.value' AS id_base64,
    try_cast('0x' || hex(try(from_base64(id_base64))) AS BIGINT) AS id_numeric
FROM typed_rows
WHERE topic = 'envelope_messages' AND place = 'after'
