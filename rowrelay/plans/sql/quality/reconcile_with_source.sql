WITH replicated AS (
    SELECT * FROM (
        SELECT * FROM customer_replica
        UNION ALL BY NAME SELECT * FROM keyed_events WHERE __source_ts_ms < 1741392000000
    )
    QUALIFY row_number() OVER (
        PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
        AND __deleted IS DISTINCT FROM 'true'
), compared AS (
    SELECT coalesce(id_numeric, id) AS id_numeric,
        CASE WHEN r.id_numeric IS NULL THEN 'missing' WHEN id IS NULL THEN 'extra'
            ELSE 'different' END AS finding,
        if(finding = 'different', concat_ws(',',
            if(r.first_name IS DISTINCT FROM x.first_name, 'first_name', NULL),
            if(r.last_name IS DISTINCT FROM x.last_name, 'last_name', NULL),
            if(r.email IS DISTINCT FROM x.email, 'email', NULL),
            if(r.phone IS DISTINCT FROM x.phone, 'phone', NULL),
            if(r.created_at IS DISTINCT FROM x.created_at, 'created_at', NULL)), NULL) AS differing
    FROM replicated r FULL JOIN (SELECT DISTINCT * FROM customer_extract) x ON id = id_numeric
)
SELECT * FROM compared WHERE differing IS DISTINCT FROM ''
