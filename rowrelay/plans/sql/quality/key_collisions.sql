SELECT id_numeric,
    (id_numeric - if(hex(id.value) >= '8', 1::HUGEINT << (8 * octet_length(id.value)),
        0))::BIGINT AS signed_value,
    id.scale AS id_scale, count(*) AS changes, max(msg_offset) AS last_offset
FROM keyed_archive
WHERE id.scale IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY id_numeric) > 1
