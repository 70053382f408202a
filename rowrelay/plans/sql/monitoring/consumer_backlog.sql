WITH positions AS (
    SELECT * FROM (
        SELECT DISTINCT consumer,
            unnest((SELECT list(DISTINCT msg_partition) FROM wrapped_messages)) AS msg_partition
        FROM saved_offsets
    ) FULL JOIN saved_offsets USING (consumer, msg_partition)
), judged AS (
    SELECT *, msg_offset >= coalesce(next_offset, msg_offset) AS unread
    FROM positions LEFT JOIN (SELECT DISTINCT * FROM wrapped_messages) USING (msg_partition)
)
SELECT consumer, msg_partition, count(*) FILTER (unread) AS pending,
    coalesce(sum(octet_length(msg_value)) FILTER (unread), 0)::BIGINT AS pending_bytes,
    min(msg_ts) FILTER (unread) AS oldest_pending,
    CASE WHEN next_offset IS NULL THEN 'no_position'
         WHEN count(msg_offset) = 0 THEN 'unknown_partition'
         WHEN next_offset < min(msg_offset) THEN 'expired'
         WHEN next_offset > max(msg_offset) + 1 THEN 'ahead'
         ELSE 'ok' END AS status
FROM judged
GROUP BY consumer, msg_partition, next_offset
