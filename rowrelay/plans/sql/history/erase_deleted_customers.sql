WITH marked AS (
    SELECT DISTINCT *, id_numeric IS NOT NULL AND first_value(__deleted) OVER (
        PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC
    ) IS NOT DISTINCT FROM 'true' AS erased
    FROM archive_rows
)
SELECT msg_offset, msg_partition, id_numeric,
    if(erased, NULL, first_name) AS first_name, if(erased, NULL, last_name) AS last_name,
    if(erased, NULL, email) AS email, if(erased, NULL, phone) AS phone,
    created_at, __op, __deleted, erased
FROM marked
