SELECT id_numeric AS ID, first_name AS FIRST_NAME, last_name AS LAST_NAME,
    email AS EMAIL, phone AS PHONE, created_at AS CREATED_AT,
    __op, __table, __source_ts_ms, __deleted
FROM bare_events
WHERE __op IN ('c', 'u', 'r')
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
