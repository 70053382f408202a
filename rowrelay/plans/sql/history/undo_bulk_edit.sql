WITH stored AS (
    SELECT * REPLACE (coalesce(__source_ts_ms, -9223372036854775808) AS __source_ts_ms)
    FROM customer_replica AS replica
    WHERE coalesce(replica.__source_ts_ms, 0) < epoch_ms(TIMESTAMP '2025-03-08 11:00:00')
), log AS (
    SELECT id_numeric, __source_ts_ms AS ms, msg_offset, msg_partition, __op AS op,
        if(__deleted = 'true', NULL,
           struct_pack(first_name, last_name, email, phone, created_at)) AS image
    FROM (SELECT * FROM keyed_archive UNION ALL BY NAME SELECT * FROM keyed_events
          UNION ALL BY NAME SELECT * FROM stored)
    WHERE __source_ts_ms IS NOT NULL
), newest AS (
    SELECT DISTINCT ON (id_numeric) * FROM log ORDER BY ms DESC, msg_offset DESC, msg_partition DESC
), oldest AS (
    SELECT DISTINCT ON (id_numeric) * FROM log ORDER BY ms, msg_offset, msg_partition
), earlier AS (
    SELECT DISTINCT ON (id_numeric) * FROM log WHERE ms < epoch_ms(TIMESTAMP '2025-03-08 11:00:00')
    ORDER BY ms DESC, msg_offset DESC NULLS LAST, msg_partition DESC
)
SELECT id_numeric, earlier.ms IS NOT NULL OR oldest.op IS NOT DISTINCT FROM 'c' AS restorable,
    unnest(coalesce(earlier.image, newest.image)),
    CASE WHEN NOT restorable THEN NULL WHEN newest.image IS NULL THEN 'c'
        WHEN earlier.image IS NULL THEN 'd' ELSE 'u' END AS __op,
    CASE WHEN restorable THEN if(earlier.image IS NULL, 'true', 'false') END AS __deleted
FROM newest JOIN oldest USING (id_numeric) LEFT JOIN earlier USING (id_numeric)
WHERE newest.ms >= epoch_ms(TIMESTAMP '2025-03-08 11:00:00')
    AND newest.ms < epoch_ms(TIMESTAMP '2025-03-08 12:00:00')
    AND (NOT restorable OR newest.image IS DISTINCT FROM earlier.image)
