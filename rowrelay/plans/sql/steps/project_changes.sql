SELECT msg_offset, msg_partition, id_numeric AS ID_numeric,
    first_name AS FIRST_NAME, last_name AS LAST_NAME, email AS EMAIL, phone AS PHONE,
    created_at AS CREATED_AT, __op, __deleted
FROM wrapped_events
