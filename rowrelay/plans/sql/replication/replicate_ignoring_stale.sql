SELECT id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted
FROM (SELECT * FROM customer_replica UNION ALL BY NAME SELECT * FROM keyed_events)
QUALIFY row_number() OVER (
    PARTITION BY id_numeric ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
