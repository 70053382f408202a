SELECT msg_offset, msg_partition, id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted
FROM wrapped_events
