-- Stock events with their cost decoded in 128-bit integer arithmetic.
WITH padded AS (
    SELECT *,
        try_cast(regexp_extract(obj -> '$.UNIT_COST.scale', '^-?[0-9]+$') AS INTEGER) AS cost_scale,
        if(json_type(obj, '$.UNIT_COST.value') = 'VARCHAR',
           nullif(hex(try(from_base64(obj ->> '$.UNIT_COST.value'))), ''), NULL) AS digits,
        if(digits >= '8', 'F', '0') AS fill,
        if(length(ltrim(digits, fill)) <= 32, lpad(ltrim(digits, fill), 32, fill), NULL) AS wide
    FROM stock_events
), whole AS (
    SELECT *,
        ('0x' || wide[1:16])::UBIGINT::HUGEINT - if(fill = 'F', 1::HUGEINT << 64, 0) AS high,
        try((high * (1::HUGEINT << 64) + ('0x' || wide[17:32])::UBIGINT)::DECIMAL(38,
            0)) AS unscaled
    FROM padded
), scaled AS (
    SELECT *,
        abs(unscaled::HUGEINT) AS size,
        try_cast(rpad('1', (least(abs(cost_scale::BIGINT - 4), 50) + 1)::INTEGER,
            '0') AS HUGEINT) AS factor,
        CASE WHEN unscaled IS NULL OR cost_scale IS NULL THEN NULL
             WHEN size = 0 THEN 0
             WHEN cost_scale <= 4 THEN try(size * factor)
             ELSE coalesce((size + factor // 2) // factor, 0) END AS units
    FROM whole
)
SELECT *, try_cast(
    if(unscaled < 0, '-', '') || units // 10000 || '.' || lpad((units % 10000)::VARCHAR, 4, '0')
    AS DECIMAL(38, 4)) AS unit_cost
FROM scaled
