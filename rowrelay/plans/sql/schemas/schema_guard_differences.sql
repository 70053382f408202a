SELECT * FROM target_differences
