"""Health metrics for topics and their consumers. Duplicate deliveries are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowrelay.functions.clock import (
    MINUTE_MS,
    epoch_ms,
    hour_start,
    lag_ms,
    period_number,
)
from rowrelay.model import (
    ARRIVAL_TS,
    MESSAGE_KEY,
    OFFSET,
    PARTITION,
    POSITION_COLUMNS,
    SOURCE_MS,
    TOPIC,
    VALUE,
    message_id_columns,
)
from rowrelay.operators.changes import count_messages, each_position_once, keyed_only
from rowrelay.operators.ordered import after, before, with_running
from rowrelay.operators.skew import HotKeys
from rowrelay.scratch import Scratch

# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14


def compute_lag_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of delivery lag for each arrival hour.

    Ranks come from cumulative counts over the distinct lags, which avoids collecting an hour's
    values in one task, even during a spike caused by a draining backlog.
    """
    histogram = (
        _compute_lags(events)
        .groupBy("hour_start", "lag_ms")
        .agg(F.expr("count(*) AS n"))
    )
    ranked = with_running(
        histogram,
        ["hour_start"],
        ["lag_ms"],
        below=before("sum", "n"),
        above=after("sum", "n"),
    ).withColumn("rank", F.expr("coalesce(below, 0) + n"))
    rank_condition = "100 * rank >= {} * (rank + coalesce(above, 0))"
    return ranked.groupBy("hour_start").agg(
        F.expr("sum(n) AS changes"),
        F.expr("min(lag_ms) AS min_ms"),
        *(
            F.expr(f"min(if({rank_condition.format(p)}, lag_ms, NULL)) AS p{p}_ms")
            for p in percentiles
        ),
        F.expr("max(lag_ms) AS max_ms"),
    )


def estimate_lag_quantiles(
    events: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each topic's lag at `permilles`, with relative rank error at most 1/`accuracy`."""
    quantiles = F.percentile_approx("lag_ms", [p / 1000 for p in permilles], accuracy)
    return (
        _compute_lags(events)
        .groupBy(TOPIC)
        .agg(F.map_from_arrays(F.lit(list(permilles)), quantiles).alias("lags"))
        .select(TOPIC, F.explode("lags").alias("permille", "lag_ms"))
    )


def compute_consumer_backlog(
    messages: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Compute the backlog and offset status for each consumer and partition.

    `committed_offsets` has columns (consumer, msg_partition, next_offset). These offsets split
    each partition into ranges. Messages are aggregated once per range, and a consumer's backlog
    is the sum of the ranges from its offset onward.
    """
    boundaries = committed_offsets.groupBy(PARTITION).agg(
        F.collect_set("next_offset").alias("cuts")
    )
    range_start = F.expr(
        f"array_max(filter(cuts, cut -> cut <= {OFFSET})) AS next_offset"
    )
    message_sizes = messages.select(
        *POSITION_COLUMNS, ARRIVAL_TS, F.length(VALUE).alias("bytes")
    )
    range_stats, partitions = Scratch(messages.sparkSession).keep_measured(
        HotKeys.of(messages, [PARTITION])
        .join(each_position_once(message_sizes), boundaries, [PARTITION], "left")
        .groupBy(PARTITION, range_start)
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("sum(bytes) AS bytes"),
            F.expr(f"min({ARRIVAL_TS}) AS oldest"),
            F.expr(f"min({OFFSET}) AS low"),
            F.expr(f"max({OFFSET}) AS high"),
        ),
        F.collect_set(PARTITION),
    )
    consumer_positions = (
        committed_offsets.select("consumer")
        .distinct()
        .withColumn(PARTITION, F.explode(F.lit(list(partitions)).cast("array<int>")))
        .join(committed_offsets, ["consumer", PARTITION], "full")
    )
    partition_window = Window.partitionBy(PARTITION)
    backlog_window = partition_window.orderBy(F.desc_nulls_last("next_offset"))
    status = """CASE
        WHEN next_offset IS NULL THEN 'no_position'
        WHEN low IS NULL THEN 'unknown_partition'
        WHEN next_offset < low THEN 'expired'
        WHEN next_offset > try_add(high, 1) THEN 'ahead'
        ELSE 'ok' END AS status"""
    return (
        consumer_positions.unionByName(range_stats, allowMissingColumns=True)
        .withColumns(
            {
                "pending": F.coalesce(F.sum("messages").over(backlog_window), F.lit(0)),
                "pending_bytes": F.coalesce(
                    F.sum("bytes").over(backlog_window), F.lit(0)
                ),
                "oldest_pending": F.min("oldest").over(backlog_window),
                "low": F.min("low").over(partition_window),
                "high": F.max("high").over(partition_window),
            }
        )
        .filter("consumer IS NOT NULL")
        .selectExpr(
            "consumer", PARTITION, "pending", "pending_bytes", "oldest_pending", status
        )
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Compute volume, redelivery and skew metrics for each topic partition."""
    per_message = messages.groupBy(
        TOPIC, *POSITION_COLUMNS, MESSAGE_KEY, F.length(VALUE).alias("bytes")
    ).agg(F.expr("count(*) AS deliveries"))
    return (
        per_message.groupBy(TOPIC, PARTITION)
        .agg(
            F.expr("sum(deliveries) AS deliveries"),
            F.expr("count(*) AS messages"),
            F.expr("count_if(bytes IS NULL) AS tombstones"),
            F.expr(f"count(DISTINCT {MESSAGE_KEY}) AS message_keys"),
            F.expr("coalesce(sum(bytes), 0) AS value_bytes"),
            F.expr(f"min({OFFSET}) AS first_offset"),
            F.expr(f"max({OFFSET}) AS last_offset"),
        )
        .withColumn(
            "load_ratio",
            F.expr(f"messages / avg(messages) OVER (PARTITION BY {TOPIC})"),
        )
    )


def get_top_changed_keys(
    events: DataFrame, keys: Sequence[str], top_n: int
) -> DataFrame:
    """Return the `top_n` keys by change count and their traffic share. Smaller keys win ties."""
    per_key, total_changes = Scratch(events.sparkSession).keep_measured(
        count_messages(keyed_only(events, keys), [*keys, PARTITION])
        .groupBy(*keys)
        .agg(F.expr("sum(messages) AS changes"), F.expr("count(*) AS n_partitions")),
        F.sum("changes"),
    )
    order = [F.desc("changes"), *keys]
    return (
        per_key.orderBy(*order)
        .limit(top_n)
        .select(
            *keys,
            F.row_number().over(Window.orderBy(*order)).alias("key_rank"),
            "changes",
            (F.col("changes") / F.lit(total_changes).cast("bigint")).alias(
                "traffic_share"
            ),
            "n_partitions",
        )
    )


def estimate_distinct_keys(changes: DataFrame, key: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct key counts by arrival day.

    A single pass builds one HyperLogLog sketch per day, so the windows merge sketches, not rows.
    """
    daily_sketches = (
        keyed_only(changes, [key])
        .groupBy(F.to_date(ARRIVAL_TS).alias("arrival_day"))
        .agg(F.hll_sketch_agg(key, _HLL_BITS).alias("sketch"))
    )
    window = Window.orderBy(F.unix_date("arrival_day"))
    merged_sketch = F.hll_union_agg("sketch", allowDifferentLgConfigK=False)
    return daily_sketches.select(
        "arrival_day",
        F.hll_sketch_estimate("sketch").alias("day_keys"),
        F.hll_sketch_estimate(merged_sketch.over(window.rangeBetween(-6, 0))).alias(
            "week_keys"
        ),
        F.hll_sketch_estimate(merged_sketch.over(window)).alias("total_keys"),
    )


def count_upserts_by_interval(
    events: DataFrame, keys: Sequence[str], minutes: Sequence[int]
) -> DataFrame:
    """Count batches, total upserts and maximum upserts per batch for each interval in `minutes`.

    Each batch performs one upsert per distinct key. Batches are epoch-aligned tumbling windows on
    arrival time. Batches with no keyed events are excluded.
    """
    minute = period_number(epoch_ms(F.col(ARRIVAL_TS)), MINUTE_MS).alias("minute")
    return (
        keyed_only(events, keys)
        .select(
            *keys, minute, F.explode(F.lit(list(minutes))).alias("interval_minutes")
        )
        .withColumn("minute", F.expr("minute - pmod(minute, interval_minutes)"))
        .groupBy("interval_minutes", "minute")
        .agg(F.count_distinct(*keys).alias("upserts"))
        .groupBy("interval_minutes")
        .agg(
            F.expr("count(*) AS batches"),
            F.expr("sum(upserts) AS upserts"),
            F.expr("max(upserts) AS largest_batch"),
        )
    )


def _compute_lags(events: DataFrame) -> DataFrame:
    timestamped = events.filter(f"{SOURCE_MS} IS NOT NULL")
    deduplicated = each_position_once(
        timestamped.select(*message_id_columns(events.columns), ARRIVAL_TS, SOURCE_MS)
    )
    arrival_ts = F.col(ARRIVAL_TS)
    return deduplicated.withColumns(
        {
            "hour_start": hour_start(arrival_ts),
            "lag_ms": lag_ms(arrival_ts, F.col(SOURCE_MS)),
        }
    )
