SELECT msg_offset, msg_partition, octet_length(msg_value) AS value_bytes,
    if(msg_key IS NULL, 0, count(*) OVER same_key - 1) AS superseded
FROM (SELECT DISTINCT * FROM wrapped_messages)
WINDOW same_key AS (PARTITION BY msg_partition, msg_key)
QUALIFY msg_key IS NULL OR (msg_value IS NOT NULL AND msg_offset = max(msg_offset) OVER same_key)
