SELECT DISTINCT id_numeric, __source_ts_ms, __op, first_name, last_name, email, phone, created_at
FROM keyed_events
