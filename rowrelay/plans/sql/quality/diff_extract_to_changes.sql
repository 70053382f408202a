WITH stored AS (
    SELECT id_numeric, struct_pack(first_name, last_name, email, phone, created_at) AS old
    FROM customer_replica WHERE __deleted IS DISTINCT FROM 'true'
), exported AS (
    SELECT DISTINCT id AS id_numeric,
        struct_pack(first_name, last_name, email, phone, created_at) AS new
    FROM customer_extract
)
SELECT id_numeric, unnest(coalesce(new, old)),
    CASE WHEN old IS NULL THEN 'c' WHEN new IS NULL THEN 'd' ELSE 'u' END AS __op,
    (new IS NULL)::VARCHAR AS __deleted
FROM stored FULL JOIN exported USING (id_numeric)
WHERE old IS DISTINCT FROM new
