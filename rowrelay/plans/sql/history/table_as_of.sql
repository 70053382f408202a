SELECT as_of, id_numeric, first_name, last_name, email, phone, created_at
FROM (
    SELECT *, unnest(generate_series(DATE '2025-01-13', DATE '2025-03-03',
        INTERVAL 7 DAY))::DATE AS as_of
    FROM keyed_archive
)
WHERE __source_ts_ms < epoch_ms(as_of::TIMESTAMP)
QUALIFY row_number() OVER (
        PARTITION BY as_of, id_numeric
        ORDER BY __source_ts_ms DESC, msg_offset DESC, msg_partition DESC) = 1
    AND __deleted IS DISTINCT FROM 'true'
