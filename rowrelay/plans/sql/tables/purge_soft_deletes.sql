SELECT * FROM customer_replica
WHERE (__deleted = 'true' AND __source_ts_ms < 1738368000000) IS NOT TRUE
