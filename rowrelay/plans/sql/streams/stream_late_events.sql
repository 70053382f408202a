WITH watermarks AS (
    SELECT msg_ts::DATE AS batch_day, max(max(__source_ts_ms)) OVER (
        ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING) - 3600000 AS watermark_ms
    FROM wrapped_events GROUP BY batch_day
)
SELECT DISTINCT msg_offset, msg_partition, batch_day, __source_ts_ms, watermark_ms
FROM wrapped_events JOIN watermarks ON batch_day = msg_ts::DATE
WHERE __source_ts_ms < watermark_ms
