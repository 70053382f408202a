WITH marked AS (
    SELECT *, max(msg_offset) FILTER (msg_ts < TIMESTAMP '2025-03-05')
        OVER (PARTITION BY msg_partition) AS held
    FROM wrapped_messages
)
SELECT unnest(if(msg_offset <= held, ['earliest'], ['earliest', 'latest'])) AS start_mode,
    msg_offset, msg_partition, msg_ts, octet_length(msg_value) AS value_bytes
FROM marked
