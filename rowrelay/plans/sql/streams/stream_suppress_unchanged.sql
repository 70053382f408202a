SELECT msg_offset, msg_partition, id_numeric, first_name, last_name, email, phone, created_at,
    state = 'deleted' AS is_deleted
FROM (
    SELECT *, if(__deleted = 'true', 'deleted',
        json_array(first_name, last_name, email, phone, created_at)::VARCHAR) AS state
    FROM keyed_events
)
QUALIFY state IS DISTINCT FROM lag(state)
    OVER (PARTITION BY id_numeric ORDER BY msg_offset, msg_partition)
