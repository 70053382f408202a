SELECT *, CASE
    WHEN __op = 'c' AND previous_op IN ('c', 'u', 'r') THEN 'create_on_live'
    WHEN __op IN ('u', 'd') AND previous_op = 'd' THEN 'change_after_delete'
    WHEN __op IN ('u', 'd') AND previous_op IS NULL THEN 'change_before_create' END AS violation
FROM (
    SELECT msg_offset, msg_partition, id_numeric, __op,
        lag(__op) OVER (PARTITION BY id_numeric ORDER BY msg_offset, msg_partition) AS previous_op
    FROM keyed_archive WHERE __op IN ('c', 'u', 'r', 'd')
)
WHERE violation IS NOT NULL
