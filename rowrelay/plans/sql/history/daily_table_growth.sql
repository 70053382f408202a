WITH days AS (
    SELECT unnest(generate_series(min(msg_ts::DATE), max(msg_ts::DATE),
        INTERVAL 1 DAY))::DATE AS arrival_day
    FROM keyed_archive
), so_far AS (
    SELECT arrival_day, id_numeric, min(msg_ts::DATE) AS first_day,
        arg_max(__deleted IS DISTINCT FROM 'true',
            (msg_ts::DATE, msg_offset, msg_partition)) AS live
    FROM days JOIN keyed_archive ON msg_ts::DATE <= arrival_day
    GROUP BY ALL
)
SELECT arrival_day, count(*) FILTER (first_day = arrival_day) AS new_keys, count(*) AS stored_rows,
    count(*) FILTER (live) AS live_rows
FROM so_far
GROUP BY arrival_day
