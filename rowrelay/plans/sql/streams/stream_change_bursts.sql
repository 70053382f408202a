WITH instants AS (
    SELECT id_numeric, __source_ts_ms AS ms, count(*) AS n,
        ms - lag(ms) OVER (PARTITION BY id_numeric ORDER BY ms) AS gap
    FROM keyed_events WHERE __source_ts_ms IS NOT NULL GROUP BY id_numeric, ms
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY id_numeric ORDER BY ms) AS burst
    FROM instants
)
SELECT id_numeric, min(ms) AS start_ms, max(ms) AS end_ms, sum(n)::BIGINT AS changes
FROM numbered
GROUP BY id_numeric, burst
HAVING changes >= 3
