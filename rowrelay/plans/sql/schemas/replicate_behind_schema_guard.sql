-- Holds for targets that, if they match the stream at all, have the replica's columns.
WITH fitting AS (
    SELECT target_name FROM target_columns
    WHERE target_name IN ('crm_customers', 'billing_customers')
    EXCEPT SELECT target_name FROM target_differences
), latest AS (
    SELECT id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted
    FROM keyed_events
    QUALIFY row_number() OVER (
        PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
)
SELECT unnest((SELECT list(target_name) FROM fitting)) AS target_name, * FROM latest
