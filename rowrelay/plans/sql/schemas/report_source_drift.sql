SELECT field_name, count(*) AS messages, count(value_text) AS filled_messages,
    min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM (
    SELECT DISTINCT msg_offset, msg_partition, msg_ts, unnest(json_keys(obj)) AS field_name,
        unnest(json_extract_string(obj, '$.*')) AS value_text
    FROM wrapped_events WHERE json_type(obj) = 'OBJECT'
)
WHERE field_name NOT IN ('ID', 'FIRST_NAME', 'LAST_NAME', 'EMAIL', 'PHONE', 'CREATED_AT',
    '__op', '__table', '__source_ts_ms', '__deleted')
GROUP BY field_name
