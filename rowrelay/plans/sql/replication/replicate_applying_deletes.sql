SELECT id_numeric, first_name, last_name, email, phone, created_at
FROM (SELECT * FROM customer_replica UNION ALL BY NAME SELECT * FROM keyed_events)
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
    AND __deleted IS DISTINCT FROM 'true'
