WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY msg_offset, msg_partition) AS step FROM envelopes
)
SELECT u.msg_offset, u.msg_partition, u.old.id_numeric,
    p.msg_offset AS previous_offset, p.msg_partition AS previous_partition,
    (u.old.first_name IS DISTINCT FROM p.new.first_name)::INTEGER
        + (u.old.last_name IS DISTINCT FROM p.new.last_name)::INTEGER
        + (u.old.email IS DISTINCT FROM p.new.email)::INTEGER
        + (u.old.phone IS DISTINCT FROM p.new.phone)::INTEGER
        + (u.old.created_at IS DISTINCT FROM p.new.created_at)::INTEGER AS differing_fields
FROM numbered u ASOF JOIN numbered p ON u.old.id_numeric = p.new.id_numeric AND u.step > p.step
WHERE u.op = 'u' AND differing_fields > 0
