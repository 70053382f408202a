SELECT topic, array_to_string(steps, '.') AS field_path, coalesce(kind, 'string') AS field_type
FROM json_members
WHERE message_no = 1
