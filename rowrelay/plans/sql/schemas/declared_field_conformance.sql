WITH listed AS (
    SELECT DISTINCT msg_offset, msg_partition, msg_ts, obj,
        unnest(['ID', 'FIRST_NAME', 'LAST_NAME', 'EMAIL', 'PHONE', 'CREATED_AT',
            '__op', '__table', '__source_ts_ms', '__deleted']) AS field_name
    FROM wrapped_events WHERE json_type(obj) = 'OBJECT'
), judged AS (
    SELECT *, json_type(obj, '$.' || field_name) AS kind, CASE
        WHEN field_name = 'ID' THEN kind = 'OBJECT'
        WHEN field_name IN ('CREATED_AT', '__source_ts_ms')
            THEN kind LIKE '%BIGINT' AND try_cast(obj ->> field_name AS BIGINT) IS NOT NULL
        ELSE kind = 'VARCHAR' END AS ok
    FROM listed
)
SELECT msg_ts::DATE AS arrival_day, field_name,
    count(*) FILTER (kind IS NULL) AS n_absent, count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (ok) AS n_ok, count(*) FILTER (kind != 'NULL' AND NOT ok) AS n_wrong_kind
FROM judged
GROUP BY ALL
