SELECT msg_offset, msg_partition, id_numeric,
    CASE WHEN id.value IS NULL THEN 'missing' WHEN octet_length(id.value) = 0 THEN 'empty'
         WHEN id_numeric IS NULL THEN 'overflow' ELSE 'ok' END AS key_status
FROM archive_rows
