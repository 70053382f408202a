SELECT __source_ts_ms - (__source_ts_ms % 3600000 + 3600000) % 3600000 AS hour_start_ms,
    count(*) FILTER (__op = 'c') AS n_creates, count(*) FILTER (__op = 'u') AS n_updates,
    count(*) FILTER (__op = 'r') AS n_reads, count(*) FILTER (__op = 'd') AS n_deletes,
    count(*) - n_creates - n_updates - n_reads - n_deletes AS n_other
FROM (SELECT DISTINCT msg_offset, msg_partition, __source_ts_ms, __op FROM wrapped_events)
WHERE __source_ts_ms IS NOT NULL
GROUP BY 1
