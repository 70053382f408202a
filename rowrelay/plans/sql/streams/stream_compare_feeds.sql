SELECT b.msg_offset, b.msg_partition, b.id_numeric, count(w.msg_offset) AS n_matches,
    min(w.msg_offset) AS wrapped_offset
FROM (SELECT DISTINCT * FROM bare_events WHERE __source_ts_ms IS NOT NULL AND __op IS NOT NULL) b
LEFT JOIN keyed_events w
    ON w.id_numeric = b.id_numeric AND w.__source_ts_ms = b.__source_ts_ms AND w.__op = b.__op
    AND abs(epoch_us(w.msg_ts) - epoch_us(b.msg_ts)) <= 3600000000
GROUP BY ALL
