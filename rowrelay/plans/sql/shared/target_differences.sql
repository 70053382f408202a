SELECT target_name, field_name,
    CASE WHEN field_type IS NULL THEN 'only_in_batch' WHEN batch_type IS NULL THEN 'only_in_target'
         ELSE 'type_differs' END AS difference,
    batch_type, field_type AS target_type
FROM (
    SELECT target_name, unnest((SELECT list(f) FROM batch_fields f), recursive := true)
    FROM (SELECT DISTINCT target_name FROM target_columns)
)
FULL JOIN target_columns USING (target_name, field_name)
WHERE batch_type IS DISTINCT FROM field_type
