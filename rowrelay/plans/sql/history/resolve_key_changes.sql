WITH RECURSIVE renames AS (
    SELECT msg_offset, msg_partition, old.id_numeric AS old_id, new.id_numeric AS new_id,
        row_number() OVER (ORDER BY msg_offset, msg_partition) AS step
    FROM envelopes WHERE op = 'u' AND old.id_numeric != new.id_numeric
), linked AS (
    SELECT *, (SELECT min(step) FROM renames n
        WHERE n.old_id = r.new_id AND n.step > r.step) AS successor
    FROM renames r
), walk AS (
    SELECT msg_offset, msg_partition, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops,
        successor
    FROM linked
    UNION ALL
    SELECT w.msg_offset, w.msg_partition, w.old_id, w.new_id, l.new_id, w.hops + 1, l.successor
    FROM walk w JOIN linked l ON l.step = w.successor
)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL
