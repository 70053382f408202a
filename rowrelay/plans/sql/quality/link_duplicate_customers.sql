WITH RECURSIVE live AS (
    SELECT id_numeric,
        nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '') AS mail,
        nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS digits
    FROM customer_replica WHERE __deleted IS DISTINCT FROM 'true'
), links AS (
    SELECT a.id_numeric AS a, b.id_numeric AS b FROM live a JOIN live b USING (mail)
    UNION SELECT a.id_numeric, b.id_numeric FROM live a JOIN live b USING (digits)
), reached AS (
    SELECT id_numeric, id_numeric AS other FROM live
    UNION SELECT id_numeric, b FROM reached JOIN links ON a = other
)
SELECT id_numeric, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id_numeric
