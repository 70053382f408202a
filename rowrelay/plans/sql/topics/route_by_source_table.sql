SELECT DISTINCT topic, msg_offset, msg_partition,
    CASE __table WHEN 'CUSTOMERS' THEN 'customers' WHEN 'STOCK' THEN 'stock'
        ELSE 'unrouted' END AS route,
    if(route = 'customers', id_numeric, NULL) AS id_numeric,
    if(route = 'stock', sku, NULL) AS sku,
    if(route = 'stock', warehouse, NULL) AS warehouse,
    if(route != 'unrouted', __op, NULL) AS __op
FROM typed_rows
WHERE topic IN ('wrapped_messages', 'stock_messages') AND place = 'payload'
