-- Every delivery read by the declared schemas, once for each place where a row can sit.
SELECT
    topic, place, msg_offset, msg_partition, msg_ts, msg_value, doc, obj,
    try_cast(regexp_extract(obj -> '$.ID.scale', '^-?[0-9]+$') AS INTEGER) AS id_scale,
    if(json_type(obj, '$.ID.value') = 'VARCHAR',
       hex(try(from_base64(obj ->> '$.ID.value'))), NULL) AS id_hex,
    try_cast('0x' || id_hex AS BIGINT) AS id_numeric,
    obj ->> '$.FIRST_NAME' AS first_name,
    obj ->> '$.LAST_NAME' AS last_name,
    obj ->> '$.EMAIL' AS email,
    obj ->> '$.PHONE' AS phone,
    try_cast(regexp_extract(obj -> '$.CREATED_AT', '^-?[0-9]+$') AS BIGINT) AS created_at,
    try_cast(regexp_extract(obj -> '$.SKU', '^-?[0-9]+$') AS BIGINT) AS sku,
    obj ->> '$.WAREHOUSE' AS warehouse,
    try_cast(regexp_extract(obj -> '$.QUANTITY', '^-?[0-9]+$') AS BIGINT) AS quantity,
    obj ->> '$.__op' AS __op,
    obj ->> '$.__table' AS __table,
    try_cast(regexp_extract(obj -> '$.__source_ts_ms', '^-?[0-9]+$') AS BIGINT) AS __source_ts_ms,
    obj ->> '$.__deleted' AS __deleted,
    doc ->> '$.payload.op' AS envelope_op,
    try_cast(regexp_extract(doc -> '$.payload.source.ts_ms', '^-?[0-9]+$') AS BIGINT) AS envelope_ms
FROM (
    SELECT *,
        unnest(['top', 'payload', 'before', 'after']) AS place,
        unnest(json_extract(doc, ['$', '$.payload', '$.payload.before', '$.payload.after'])) AS obj
    FROM deliveries
)
