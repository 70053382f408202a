-- Every row of the four topics, with its text and, if that is a JSON object, its document.
SELECT *, CASE WHEN json_valid(json_str)
    THEN if(json_type(json_str) = 'OBJECT', json_str::JSON, NULL) END AS doc
FROM (
    SELECT *, coalesce(try(decode(msg_value)), array_to_string(list_transform(
        -- Cut into UTF-8 sequences, whole or broken off, and replace those that do not decode.
        regexp_extract_all(hex(msg_value),
            '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).(?:[89AB].)?'
            || '|(?:F0[9AB]|F48|F[1-3][89AB]).(?:[89AB].){0,2}|..'),
        lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), '')) AS json_str
    FROM (
        SELECT 'wrapped_messages' AS topic, * FROM wrapped_messages
        UNION ALL SELECT 'bare_messages', * FROM bare_messages
        UNION ALL SELECT 'envelope_messages', * FROM envelope_messages
        UNION ALL SELECT 'stock_messages', * FROM stock_messages
    )
)
