WITH fields AS (
    SELECT steps[1] AS field_name, coalesce(kind, 'string') AS kind
    FROM json_members WHERE topic = 'bare_messages' AND message_no = 1 AND len(steps) = 1
), listed AS (
    SELECT DISTINCT msg_offset, msg_partition, doc,
        unnest((SELECT list(f) FROM fields f), recursive := true)
    FROM deliveries WHERE topic = 'bare_messages'
), found AS (
    SELECT *, json_extract(doc, '$.*')[list_position(json_keys(doc), field_name)] AS node
    FROM listed
)
SELECT msg_offset, msg_partition, field_name,
    coalesce(CASE kind
        WHEN 'string' THEN json_type(node) != 'NULL'
        WHEN 'bigint' THEN try_cast(regexp_extract(node, '^-?[0-9]+$') AS BIGINT) IS NOT NULL
        WHEN 'double' THEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        WHEN 'struct' THEN json_type(node) = 'OBJECT'
        ELSE json_type(node) = upper(kind) END, false) AS has_value,
    if(has_value AND kind IN ('string', 'bigint', 'boolean'), node ->> '$', NULL) AS value_text
FROM found
