"""Stateful streaming jobs. Each returns its final stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.clock import HOUR_MS, MINUTE_MS
from rowrelay.model import (
    ARRIVAL_TS,
    MESSAGE_KEY,
    OP,
    POSITION_COLUMNS,
    SOURCE_MS,
    TOPIC,
    VALUE,
    MessageFormat,
)
from rowrelay.operators.changes import DeleteRule, apply_delete_rule, for_target
from rowrelay.plans.inputs import (
    BARE,
    BUSINESS_COLUMNS,
    KEY,
    REPLICA,
    STOCK,
    STOCK_KEYS,
    STOCK_REPLICA,
    TOPIC_FORMATS,
    WRAPPED,
    JobWorkspace,
    customer_events,
    stock_events,
)
from rowrelay.sources.tables import read_table, union_all
from rowrelay.streaming import aggregates, deduplication, intervals
from rowrelay.streaming.comparison import dry_run, match_feeds
from rowrelay.streaming.routing import LATE, divert_late_events
from rowrelay.streaming.stream import subscribe


def stream_drop_resent_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once customer feed into a log with one row per source change.

    A resent change gets a new position, so changes are deduplicated by key, source time, operation
    and business values instead. The log contains those columns.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, WRAPPED)
    events = subscribe(feed, workspace.checkpoint).transform(customer_events)
    change_log = deduplication.deduplicate_changes(
        events, [KEY], BUSINESS_COLUMNS, workspace.path("changes")
    )
    return change_log.read().drop(deduplication.FINGERPRINT, deduplication.SOURCE_DAY)


def stream_suppress_unchanged(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Emit only the events that change a customer's row, to avoid no-op writes to the replica.

    A customer's first event is always emitted; a repeated delete never is. Returns the position,
    key, business columns and `is_deleted` of each emitted event.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.ordered_feed(data_dir, WRAPPED)
    events = subscribe(feed, workspace.checkpoint).transform(customer_events)
    change_log = deduplication.suppress_unchanged(
        events, [KEY], BUSINESS_COLUMNS, workspace.path("state")
    )
    return change_log.read().drop(deduplication.FINGERPRINT)


def stream_hourly_change_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of creates, updates, snapshot reads and deletes per source-time hour.

    The counts reflect source activity regardless of delivery delays: a late event is still counted
    in the hour it occurred. Unknown and null operations are counted in `n_other`.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, WRAPPED)
    events = subscribe(feed, workspace.checkpoint).transform(
        customer_events, [OP, SOURCE_MS]
    )
    return aggregates.count_operations_hourly(events, workspace.path("counts")).read()


def stream_late_events(
    spark: SparkSession,
    data_dir: str,
    lateness_ms: int = HOUR_MS,
    work_dir: str | None = None,
) -> DataFrame:
    """Route events that lag the daily batches by more than `lateness_ms` to a side table.

    They can be inspected there instead of overwriting newer rows. Returns each late event's
    position, `batch_day` and source time, and the `watermark_ms` it fell behind.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.daily_feed(data_dir, [*POSITION_COLUMNS, MESSAGE_KEY, VALUE])
    events = subscribe(feed, workspace.checkpoint).transform(
        customer_events, [SOURCE_MS]
    )
    event_log = divert_late_events(events, workspace.path("events"), lateness_ms)
    late_events = event_log.read().filter(F.col("timeliness") == LATE)
    return late_events.select(
        *POSITION_COLUMNS,
        F.to_date(ARRIVAL_TS).alias("batch_day"),
        SOURCE_MS,
        "watermark_ms"
    )


def stream_change_bursts(
    spark: SparkSession,
    data_dir: str,
    gap_ms: int = 30 * MINUTE_MS,
    min_changes: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Sessionize each customer's changes to detect bursts, e.g. from a looping client or bulk edit.

    A session ends after a gap of more than `gap_ms` in source time, and a late event can merge two
    sessions. Returns the key, `start_ms`, `end_ms` and number of `changes` for sessions with at
    least `min_changes` changes.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, WRAPPED)
    events = subscribe(feed, workspace.checkpoint).transform(
        customer_events, [KEY, SOURCE_MS]
    )
    sessions = intervals.maintain_sessions(
        events, [KEY], gap_ms, workspace.path("bursts")
    )
    return sessions.read().filter(F.col("changes") >= min_changes)


def stream_stock_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of stock quantities, merging late changes into stored intervals.

    Each row gives a SKU's quantity in a warehouse from `valid_from_ms` until its next change or
    delete at `valid_to_ms`, which is null for the current row.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, STOCK)
    events = subscribe(feed, workspace.checkpoint).transform(stock_events)
    history = intervals.maintain_history(
        events, STOCK_KEYS, ["quantity"], workspace.path("history")
    )
    return history.read().filter("NOT deleted").drop("deleted", *POSITION_COLUMNS)


def stream_warehouse_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain per-warehouse totals incrementally, without re-aggregating all stock for each batch.

    `skus` counts the SKUs held, `total_quantity` sums their quantities, and `short_skus` counts those
    with a quantity of zero or less. The stock table is seeded from the stock replica.
    """
    workspace = JobWorkspace(spark, work_dir)
    columns = [*STOCK_KEYS, "quantity"]
    measures = {
        "total_quantity": F.col("quantity"),
        "short_skus": F.expr("int(quantity <= 0)"),
    }

    def to_changes(messages: DataFrame) -> DataFrame:
        return for_target(
            apply_delete_rule(stock_events(messages), DeleteRule.REMOVE), columns
        )

    initial_stock = read_table(spark, data_dir, STOCK_REPLICA).select(*columns)
    stock_table = workspace.loaded_table(initial_stock, STOCK_KEYS)
    totals_path = workspace.path("totals")
    feed = workspace.stored_feed(data_dir, STOCK)
    stream = subscribe(feed, workspace.checkpoint).transform(to_changes)
    totals = aggregates.maintain_totals(
        stream, stock_table, ["warehouse"], measures, totals_path
    )
    return totals.read().withColumnRenamed(aggregates.ROW_COUNT, "skus")


def stream_compare_feeds(
    spark: SparkSession,
    data_dir: str,
    tolerance_ms: int = HOUR_MS,
    work_dir: str | None = None,
) -> DataFrame:
    """Check that each change on the unwrapped feed also appears on the wrapped feed in time.

    Run this before migrating consumers between feeds. Returns each unwrapped change with its
    `n_matches` within `tolerance_ms` (possibly zero) and the minimum matching `wrapped_offset`.
    """
    workspace = JobWorkspace(spark, work_dir)
    topics = [BARE, WRAPPED]

    def parse_by_topic(messages: DataFrame) -> DataFrame:
        messages_by_topic = {
            topic: messages.filter(F.col(TOPIC) == topic) for topic in topics
        }
        return union_all(
            customer_events(topic_messages, [KEY, OP, SOURCE_MS], TOPIC_FORMATS[topic])
            for topic, topic_messages in messages_by_topic.items()
        )

    feed = workspace.stored_feeds(data_dir, topics)
    stream = subscribe(feed, workspace.checkpoint).transform(parse_by_topic)
    matches = match_feeds(stream, BARE, [KEY], tolerance_ms, workspace.path("state"))
    return matches.read().withColumnRenamed("least_offset", "wrapped_offset")


def stream_dry_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the effect each unwrapped event would have on the replica, without modifying it.

    Run this to validate a new feed. Each event is evaluated independently: its `effect` is insert,
    update, delete or none, and `stored_ms` is the source time of the matching replica row.
    """
    workspace = JobWorkspace(spark, work_dir)
    replica = read_table(spark, data_dir, REPLICA)
    feed = workspace.stored_feed(data_dir, BARE)
    events = subscribe(feed, workspace.checkpoint).transform(
        customer_events, shape=MessageFormat.BARE
    )
    return dry_run(
        events, replica, [KEY], BUSINESS_COLUMNS, workspace.path("effects")
    ).read()
