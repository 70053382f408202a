SELECT id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted,
    if(batch_no <= 2, 1, 2) AS run_no
FROM (SELECT *, dense_rank() OVER (ORDER BY msg_ts::DATE) AS batch_no FROM wrapped_events)
WHERE id_numeric IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_numeric ORDER BY batch_no DESC, msg_offset DESC, msg_partition DESC) = 1
