WITH lags AS (
    SELECT DISTINCT msg_offset, msg_partition, date_trunc('hour', msg_ts) AS hour_start,
        epoch_us(msg_ts) // 1000 - __source_ts_ms AS lag_ms
    FROM wrapped_events WHERE __source_ts_ms IS NOT NULL
), hours AS (
    SELECT hour_start, count(*) AS changes, list(lag_ms ORDER BY lag_ms) AS sorted FROM lags
    GROUP BY 1
)
SELECT hour_start, changes, sorted[1] AS min_ms, sorted[(50 * changes + 99) // 100] AS p50_ms,
    sorted[(95 * changes + 99) // 100] AS p95_ms, sorted[(99 * changes + 99) // 100] AS p99_ms,
    sorted[-1] AS max_ms
FROM hours
