SELECT DISTINCT
    if(steps[2] = 'ID', 'id_numeric', lower(steps[2])) AS field_name,
    if(steps[2] = 'ID', 'bigint', coalesce(kind, 'string')) AS batch_type
FROM json_members
WHERE topic = 'wrapped_messages' AND message_no = 1 AND len(steps) = 2 AND steps[1] = 'payload'
