WITH kept AS (
    SELECT id_numeric, email, msg_offset AS kept_offset FROM keyed_events WHERE __deleted != 'true'
    QUALIFY row_number() OVER (
        PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
), gone AS (
    SELECT id_numeric, msg_offset AS delete_offset, __source_ts_ms AS deleted_ms FROM keyed_events
    QUALIFY row_number() OVER (
        PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
        AND __deleted = 'true'
)
SELECT * FROM kept JOIN gone USING (id_numeric)
