WITH distinct_messages AS (
    SELECT topic, msg_partition, msg_offset, msg_key, msg_value, count(*) AS copies FROM deliveries
    GROUP BY ALL
)
SELECT topic, msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
    count(*) - count(msg_value) AS tombstones, count(DISTINCT msg_key) AS message_keys,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM distinct_messages
GROUP BY topic, msg_partition
