WITH counting AS (
    SELECT * FROM stock_events
    WHERE sku IS NOT NULL AND warehouse IS NOT NULL AND __source_ts_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku, warehouse,
            __source_ts_ms ORDER BY msg_offset DESC, msg_partition DESC) = 1
)
SELECT sku, warehouse, __source_ts_ms AS valid_from_ms,
    lead(__source_ts_ms)
        OVER (PARTITION BY sku, warehouse ORDER BY __source_ts_ms) AS valid_to_ms, quantity
FROM counting
QUALIFY __deleted IS DISTINCT FROM 'true'
