SELECT *
FROM (
    SELECT id_numeric, unnest(json_keys(obj)) AS field_name,
        unnest(json_extract_string(obj, '$.*')) AS value_text
    FROM (
        SELECT * FROM keyed_events
        QUALIFY row_number() OVER (
            PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
    )
)
WHERE value_text IS NOT NULL AND regexp_full_match(field_name, '[A-Z0-9_]+')
    AND field_name NOT IN ('ID', 'FIRST_NAME', 'LAST_NAME', 'EMAIL', 'PHONE', 'CREATED_AT')
