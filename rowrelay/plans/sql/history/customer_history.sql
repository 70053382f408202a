WITH run_starts AS (
    SELECT *, row_number() OVER in_time AS step
    FROM (
        SELECT *, if(__deleted = 'true', 'deleted',
            json_array(first_name, last_name, email, phone, created_at)::VARCHAR) AS state
        FROM keyed_archive WHERE __source_ts_ms IS NOT NULL
    )
    WINDOW in_time AS (PARTITION BY id_numeric ORDER BY __source_ts_ms, msg_offset, msg_partition)
    QUALIFY state IS DISTINCT FROM lag(state) OVER in_time
), runs AS (
    SELECT *, lead(__source_ts_ms) OVER (PARTITION BY id_numeric ORDER BY step) AS valid_to_ms
    FROM run_starts
)
SELECT id_numeric, row_number() OVER (PARTITION BY id_numeric ORDER BY step) AS version_no,
    first_name, last_name, email, phone, created_at, __source_ts_ms AS valid_from_ms, valid_to_ms
FROM runs
WHERE state != 'deleted'
