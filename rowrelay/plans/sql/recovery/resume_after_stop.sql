SELECT id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted,
    if(msg_ts < TIMESTAMP '2025-03-07', 1, 2) AS run_no
FROM keyed_events
QUALIFY row_number() OVER (
    PARTITION BY id_numeric ORDER BY run_no DESC, msg_offset DESC, msg_partition DESC) = 1
