SELECT id_numeric AS ID, first_name AS FIRST_NAME, last_name AS LAST_NAME,
    email AS EMAIL, phone AS PHONE, created_at AS CREATED_AT
FROM customer_replica
WHERE __deleted IS DISTINCT FROM 'true'
