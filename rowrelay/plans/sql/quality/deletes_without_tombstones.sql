SELECT msg_offset, msg_partition, id_numeric, msg_ts, 'no_tombstone' AS reason
FROM wrapped_events
SEMI JOIN (
    SELECT msg_partition, max(msg_offset) AS msg_offset
    FROM wrapped_messages WHERE msg_key IS NOT NULL GROUP BY msg_partition, msg_key
) USING (msg_offset, msg_partition)
WHERE __deleted = 'true'
UNION
SELECT msg_offset, msg_partition, id_numeric, msg_ts, 'no_message_key'
FROM wrapped_events
WHERE __deleted = 'true' AND (msg_offset, msg_partition) IN (
    SELECT (msg_offset, msg_partition) FROM wrapped_messages WHERE msg_key IS NULL)
