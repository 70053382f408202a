SELECT DISTINCT msg_offset, msg_partition, id_numeric, message_key,
    CASE WHEN msg_key IS NULL THEN 'missing' WHEN message_key IS NULL THEN 'unreadable'
         ELSE 'different' END AS problem
FROM keyed_events
JOIN (
    SELECT msg_offset, msg_partition, msg_key, try(decode(msg_key)::JSON) AS sent,
        if(json_type(sent, '$.ID.value') = 'VARCHAR',
           try_cast('0x' || hex(try(from_base64(sent ->> '$.ID.value'))) AS BIGINT),
           NULL) AS message_key
    FROM wrapped_messages
) USING (msg_offset, msg_partition)
WHERE message_key IS DISTINCT FROM id_numeric
