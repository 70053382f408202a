WITH with_id AS (
    SELECT DISTINCT topic, true AS found FROM json_members
    WHERE message_no <= 100 AND steps = ['payload', 'ID'] AND kind = 'struct'
)
SELECT topic, msg_offset, msg_partition, found IS NOT NULL AS has_id,
    if(found, id_numeric, NULL) AS id_numeric, __op, __table
FROM typed_rows LEFT JOIN with_id USING (topic)
WHERE topic IN ('wrapped_messages', 'stock_messages') AND place = 'payload'
