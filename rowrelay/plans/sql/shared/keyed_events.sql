SELECT DISTINCT * FROM wrapped_events WHERE id_numeric IS NOT NULL
