SELECT id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted
FROM (
    SELECT * FROM customer_replica
    UNION ALL BY NAME
    SELECT * FROM keyed_events WHERE msg_ts::DATE < (
        SELECT coalesce(min(msg_ts::DATE), DATE 'infinity')
        FROM wrapped_events WHERE id_numeric IS NULL AND msg_value IS NOT NULL)
)
QUALIFY row_number() OVER (
    PARTITION BY id_numeric ORDER BY msg_ts::DATE DESC, msg_offset DESC, msg_partition DESC) = 1
