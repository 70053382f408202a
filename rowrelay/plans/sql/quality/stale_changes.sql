SELECT msg_offset, msg_partition, id_numeric,
    max(__source_ts_ms) OVER in_order - __source_ts_ms AS behind_ms,
    lead(msg_offset) OVER in_order IS NULL AS is_last
FROM keyed_events
WINDOW in_order AS (PARTITION BY id_numeric ORDER BY msg_offset, msg_partition)
QUALIFY behind_ms > 0
