SELECT msg_offset, msg_partition, id_numeric,
    CASE WHEN r.id_numeric IS NULL OR r.__deleted = 'true'
        THEN if(e.__deleted = 'true', 'none', 'insert')
         WHEN e.__deleted = 'true' THEN 'delete'
         WHEN (e.first_name, e.last_name, e.email, e.phone, e.created_at)
             IS DISTINCT FROM (r.first_name, r.last_name, r.email, r.phone, r.created_at)
                 THEN 'update'
         ELSE 'none' END AS effect,
    r.__source_ts_ms AS stored_ms
FROM bare_events e LEFT JOIN customer_replica r USING (id_numeric)
