-- Covers business fields that are inferred as text or integers, or not at all.
WITH inferred AS (
    SELECT map(list(steps[3]), list(field_type)) AS types
    FROM sampled_fields
    WHERE topic = 'envelope_messages' AND len(steps) = 3 AND steps[1:2] = ['payload', 'after']
), images AS (
    SELECT *, (SELECT types FROM inferred) AS types
    FROM typed_rows WHERE topic = 'envelope_messages' AND place = 'after'
)
SELECT msg_offset, msg_partition, if(types['ID'] = 'struct', id_numeric, NULL) AS ID_numeric,
    texts[1] AS FIRST_NAME, texts[2] AS LAST_NAME, texts[3] AS EMAIL, texts[4] AS PHONE,
    texts[5] AS CREATED_AT
FROM (
    SELECT *, list_transform(['FIRST_NAME', 'LAST_NAME', 'EMAIL', 'PHONE', 'CREATED_AT'],
        lambda name: CASE types[name]
            WHEN 'string' THEN json_extract_string(obj, name)
            WHEN 'bigint'
            THEN try_cast(regexp_extract(json_extract(obj, name), '^-?[0-9]+$') AS BIGINT)::VARCHAR
        END) AS texts
    FROM images
)
