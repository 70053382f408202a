SELECT id_numeric, first_name, last_name, email, phone, created_at
FROM (
    SELECT msg_offset, msg_partition, new.*, false AS removed FROM envelopes
    WHERE op IN ('c', 'u', 'r')
    UNION ALL
    SELECT msg_offset, msg_partition, old.*, true FROM envelopes
    WHERE op = 'd' OR (op = 'u' AND old.id_numeric != new.id_numeric)
)
WHERE id_numeric IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
    AND NOT removed
