SELECT DISTINCT * FROM typed_rows WHERE topic = 'stock_messages' AND place = 'payload'
