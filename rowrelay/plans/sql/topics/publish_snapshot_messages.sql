WITH sized AS (
    SELECT DISTINCT *, length(bin(if(id < 0, ~id, id))) // 8 + 1 AS bytes FROM customer_extract
)
SELECT id, to_base64(unhex(right(lpad(hex(id), 16, '0'), 2 * bytes))) AS id_base64,
    to_json({'payload': {
        'ID': {'scale': 0, 'value': id_base64},
        'FIRST_NAME': first_name, 'LAST_NAME': last_name, 'EMAIL': email, 'PHONE': phone,
        'CREATED_AT': created_at, '__op': 'r', '__table': 'CUSTOMERS',
        '__source_ts_ms': 1741392000000, '__deleted': 'false'}})::VARCHAR AS json_str
FROM sized
