SELECT * FROM typed_rows WHERE topic = 'bare_messages' AND place = 'top' AND id_numeric IS NOT NULL
