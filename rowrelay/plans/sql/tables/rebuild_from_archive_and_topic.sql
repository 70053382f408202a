SELECT id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted, origin
FROM (
    SELECT *, 'archive' AS origin
    FROM keyed_archive ANTI JOIN wrapped_messages USING (msg_offset, msg_partition)
    UNION ALL BY NAME
    SELECT *, 'topic' AS origin FROM keyed_events
)
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
