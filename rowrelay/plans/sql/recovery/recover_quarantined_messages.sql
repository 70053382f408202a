WITH accepted AS (
    SELECT * FROM keyed_events
    WHERE (created_at IS NOT NULL OR (obj ->> '$.CREATED_AT') IS NULL)
        AND (__source_ts_ms IS NOT NULL OR (obj ->> '$.__source_ts_ms') IS NULL)
), recovered AS (
    SELECT * REPLACE (
        if(place = 'top', __op, envelope_op) AS __op,
        if(place = 'top', __table, doc ->> '$.payload.source.table') AS __table,
        if(place = 'top', __source_ts_ms, envelope_ms) AS __source_ts_ms,
        if(place = 'top', __deleted, if(envelope_op = 'd', 'true', 'false')) AS __deleted)
    FROM typed_rows ANTI JOIN accepted USING (msg_offset, msg_partition)
    WHERE topic = 'wrapped_messages' AND id_numeric IS NOT NULL AND place = CASE 'OBJECT'
        WHEN json_type(doc, '$.payload.after') THEN 'after'
        WHEN json_type(doc, '$.payload.before') THEN 'before'
        WHEN json_type(doc, '$.payload.ID') THEN NULL
        ELSE 'top' END
        AND (created_at IS NOT NULL OR (obj ->> '$.CREATED_AT') IS NULL)
        AND if(place = 'top',
            typed_rows.__source_ts_ms IS NOT NULL OR (obj ->> '$.__source_ts_ms') IS NULL,
            envelope_ms IS NOT NULL OR (doc ->> '$.payload.source.ts_ms') IS NULL)
), vacated AS (
    SELECT old.id_numeric, msg_offset, msg_partition, true AS removed
    FROM typed_rows AS old JOIN recovered AS new USING (topic, msg_offset, msg_partition)
    WHERE old.place = 'before' AND new.__op = 'u' AND old.id_numeric != new.id_numeric
)
SELECT id_numeric, first_name, last_name, email, phone, created_at,
    __op, __table, __source_ts_ms, __deleted
FROM (SELECT * FROM accepted UNION ALL SELECT * FROM recovered UNION ALL BY NAME FROM vacated)
QUALIFY row_number() OVER (PARTITION BY id_numeric ORDER BY msg_offset DESC, msg_partition DESC) = 1
    AND removed IS NULL
