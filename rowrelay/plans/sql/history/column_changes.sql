SELECT * FROM (
    SELECT msg_offset, msg_partition,
        unnest(['FIRST_NAME', 'LAST_NAME', 'EMAIL', 'PHONE', 'CREATED_AT']) AS field_name,
        new.id_numeric,
        unnest([old.first_name, old.last_name, old.email, old.phone,
            old.created_at::VARCHAR]) AS old_value,
        unnest([new.first_name, new.last_name, new.email, new.phone,
            new.created_at::VARCHAR]) AS new_value,
        source_ms
    FROM envelopes
    WHERE op = 'u' AND old IS NOT NULL AND new IS NOT NULL
)
WHERE old_value IS DISTINCT FROM new_value
