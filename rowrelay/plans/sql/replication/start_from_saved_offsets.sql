SELECT id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted
FROM (
    SELECT * FROM customer_replica
    UNION ALL BY NAME
    SELECT * FROM keyed_events e WHERE NOT EXISTS (
        SELECT 1 FROM saved_offsets s
        WHERE consumer = 'replicator' AND s.msg_partition = e.msg_partition
            AND next_offset > e.msg_offset)
)
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
