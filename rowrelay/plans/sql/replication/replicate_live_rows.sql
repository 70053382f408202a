SELECT id_numeric AS ID, first_name AS FIRST_NAME, last_name AS LAST_NAME,
    email AS EMAIL, phone AS PHONE, created_at AS CREATED_AT
FROM keyed_events
WHERE __deleted != 'true'
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
