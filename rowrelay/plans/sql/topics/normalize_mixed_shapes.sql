SELECT DISTINCT topic, msg_offset, msg_partition,
    CASE place WHEN 'top' THEN 'bare' WHEN 'payload' THEN 'wrapped' ELSE 'envelope' END AS shape,
    id_numeric, first_name, last_name, email, phone, created_at,
    if(shape = 'envelope', envelope_op, __op) AS __op,
    if(shape = 'envelope', envelope_ms, __source_ts_ms) AS __source_ts_ms
FROM typed_rows
WHERE topic != 'stock_messages' AND id_numeric IS NOT NULL AND place = CASE
    WHEN json_type(doc, '$.payload.after') = 'OBJECT' THEN 'after'
    WHEN json_type(doc, '$.payload.before') = 'OBJECT' THEN 'before'
    WHEN json_type(doc, '$.payload.ID') = 'OBJECT' THEN 'payload'
    ELSE 'top' END
