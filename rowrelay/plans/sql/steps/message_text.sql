SELECT msg_offset, msg_partition, json_str FROM deliveries WHERE topic = 'wrapped_messages'
