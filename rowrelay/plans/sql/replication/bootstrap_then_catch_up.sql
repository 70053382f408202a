SELECT id_numeric, first_name, last_name, email, phone, created_at, origin
FROM (
    SELECT id AS id_numeric, * EXCLUDE (id), 'extract' AS origin FROM customer_extract
    UNION ALL BY NAME
    SELECT *, 'topic' AS origin FROM keyed_events WHERE __source_ts_ms >= 1741392000000
)
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
    AND __deleted IS DISTINCT FROM 'true'
