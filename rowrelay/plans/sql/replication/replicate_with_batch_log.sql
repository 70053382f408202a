WITH judged AS (
    SELECT msg_ts::DATE AS batch_day, if(__deleted != 'true', id_numeric, NULL) AS written_key,
        msg_offset
    FROM wrapped_events
), days AS (
    SELECT unnest(generate_series(min(batch_day), max(batch_day),
        INTERVAL 1 DAY))::DATE AS batch_day
    FROM judged
)
SELECT batch_day, count(msg_offset) AS received, count(written_key) AS to_write,
    count(DISTINCT written_key) AS keys_written,
    (SELECT count(DISTINCT written_key) FROM judged j
        WHERE j.batch_day <= days.batch_day) AS table_rows,
    if(count(msg_offset) = 0, 'empty', 'written') AS outcome
FROM days LEFT JOIN judged USING (batch_day)
GROUP BY days.batch_day
