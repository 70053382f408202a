SELECT id_numeric, (row_number() OVER (ORDER BY count(*) DESC, id_numeric))::INTEGER AS key_rank,
    count(*) AS changes, count(*) / sum(count(*)) OVER () AS traffic_share,
    count(DISTINCT msg_partition) AS n_partitions
FROM keyed_events
GROUP BY id_numeric
QUALIFY key_rank <= 100
