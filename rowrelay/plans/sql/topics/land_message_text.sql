SELECT DISTINCT msg_offset, msg_partition, msg_ts::DATE AS arrival_day, json_str
FROM deliveries
WHERE topic = 'wrapped_messages'
