SELECT *, try_cast('0x' || hex(id.value) AS BIGINT) AS id_numeric FROM change_archive
