SELECT
    msg_offset, msg_partition, envelope_op AS op, envelope_ms AS source_ms,
    any_value(image) FILTER (place = 'before') AS old,
    any_value(image) FILTER (place = 'after') AS new
FROM (
    SELECT *, if(json_type(obj) = 'OBJECT',
        struct_pack(id_numeric, first_name, last_name, email, phone, created_at), NULL) AS image
    FROM typed_rows WHERE topic = 'envelope_messages'
)
GROUP BY ALL
