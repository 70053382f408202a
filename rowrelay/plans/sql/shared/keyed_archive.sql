SELECT DISTINCT * FROM archive_rows WHERE id_numeric IS NOT NULL
