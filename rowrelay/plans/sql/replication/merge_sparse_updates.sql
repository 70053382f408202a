WITH settings AS (
    SELECT *, coalesce(msg_offset::HUGEINT * 4294967296 + msg_partition,
        -(1::HUGEINT << 100)) AS rank,
        CASE WHEN msg_offset IS NULL
            THEN ['FIRST_NAME', 'LAST_NAME', 'EMAIL', 'PHONE', 'CREATED_AT']
             WHEN __deleted IS DISTINCT FROM 'true' THEN json_keys(obj) END AS sent
    FROM (SELECT * FROM customer_replica UNION ALL BY NAME SELECT * FROM keyed_events)
)
SELECT id_numeric,
    arg_max_null(first_name, rank) FILTER ('FIRST_NAME' IN sent) AS first_name,
    arg_max_null(last_name, rank) FILTER ('LAST_NAME' IN sent) AS last_name,
    arg_max_null(email, rank) FILTER ('EMAIL' IN sent) AS email,
    arg_max_null(phone, rank) FILTER ('PHONE' IN sent) AS phone,
    arg_max_null(created_at, rank) FILTER ('CREATED_AT' IN sent) AS created_at,
    arg_max_null(__deleted, rank) AS __deleted
FROM settings
GROUP BY id_numeric
