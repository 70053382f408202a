WITH states AS (
    SELECT msg_ts::DATE AS batch_day, id_numeric,
        if(__deleted IS DISTINCT FROM 'true',
            struct_pack(first_name, last_name, email, phone, created_at), NULL) AS new
    FROM (SELECT * FROM customer_replica UNION ALL BY NAME SELECT * FROM keyed_events)
    QUALIFY row_number() OVER (
        PARTITION BY id_numeric, batch_day ORDER BY msg_offset DESC, msg_partition DESC) = 1
), steps AS (
    SELECT *, lag(new) OVER (PARTITION BY id_numeric ORDER BY batch_day NULLS FIRST) AS old
    FROM states
)
SELECT batch_day, id_numeric,
    CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    unnest(coalesce(new, old))
FROM steps
WHERE batch_day IS NOT NULL AND old IS DISTINCT FROM new
