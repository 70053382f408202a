SELECT interval_minutes, count(*) AS batches, sum(n)::BIGINT AS upserts, max(n) AS largest_batch
FROM (
    SELECT interval_minutes, count(DISTINCT id_numeric) AS n
    FROM (SELECT *, unnest([1, 10, 60, 1440]) AS interval_minutes FROM keyed_events)
    GROUP BY interval_minutes, time_bucket(to_minutes(interval_minutes), msg_ts)
)
GROUP BY interval_minutes
