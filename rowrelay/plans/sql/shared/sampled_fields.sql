-- The merged type of every member in the first 100 messages of each topic.
WITH merged AS (
    SELECT topic, steps, list_sort(list_distinct(list(kind))) AS kinds
    FROM json_members WHERE message_no <= 100 GROUP BY topic, steps
)
SELECT topic, steps,
    CASE WHEN len(kinds) = 1 THEN kinds[1] WHEN kinds = ['bigint', 'double'] THEN 'double'
         ELSE 'string' END AS field_type
FROM merged m
WHERE NOT EXISTS (
    SELECT 1 FROM merged above
    WHERE above.topic = m.topic AND above.kinds != ['struct']
        AND len(above.steps) < len(m.steps) AND above.steps = m.steps[1:len(above.steps)])
