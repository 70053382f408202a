SELECT __op, __deleted, count(DISTINCT (msg_offset, msg_partition)) AS messages,
    coalesce(__op IN ('c', 'u', 'r'), false) AS kept_by_operation,
    coalesce(__deleted != 'true', false) AS kept_by_flag
FROM wrapped_events
GROUP BY __op, __deleted
