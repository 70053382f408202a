SELECT * FROM typed_rows WHERE topic = 'wrapped_messages' AND place = 'payload'
