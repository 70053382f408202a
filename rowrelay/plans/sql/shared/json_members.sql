-- Every member outside arrays of every distinct message, with the message's place in its topic.
WITH RECURSIVE walk AS (
    SELECT topic,
        row_number() OVER (PARTITION BY topic ORDER BY msg_offset, msg_partition) AS message_no,
        []::VARCHAR[] AS steps, doc AS node
    FROM (SELECT DISTINCT * FROM deliveries WHERE msg_value IS NOT NULL)
    UNION ALL
    SELECT topic, message_no, list_append(steps, unnest(json_keys(node))),
        unnest(json_extract(node, '$.*'))
    FROM walk WHERE json_type(node) = 'OBJECT'
)
SELECT topic, message_no, steps, CASE json_type(node)
    WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
    ELSE if(try_cast(regexp_extract(node, '^-?[0-9]+$') AS BIGINT) IS NULL, 'double',
        'bigint') END AS kind
FROM walk WHERE len(steps) > 0
