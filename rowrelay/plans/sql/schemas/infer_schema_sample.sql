SELECT topic, array_to_string(steps, '.') AS field_path, field_type FROM sampled_fields
