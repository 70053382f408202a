SELECT id_numeric, count(*) AS n_partitions,
    any_value(msg_partition) FILTER (place = 1) AS home_partition,
    sum(n)::BIGINT AS changes, (sum(n) FILTER (place > 1))::BIGINT AS strays,
    max(newest) IS DISTINCT FROM max(newest) FILTER (place = 1) AS newest_is_stray
FROM (
    SELECT id_numeric, msg_partition, count(*) AS n, max(__source_ts_ms) AS newest,
        row_number() OVER (PARTITION BY id_numeric ORDER BY count(*) DESC, msg_partition) AS place
    FROM keyed_events GROUP BY id_numeric, msg_partition
)
GROUP BY id_numeric HAVING count(*) > 1
