SELECT msg_offset, msg_partition, id_hex, id_numeric FROM wrapped_events
