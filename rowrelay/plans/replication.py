"""Jobs that replicate CDC topics into keyed tables. Unless stated otherwise, each job returns its
final table, drops null-key messages and counts them in its batch log, and keeps the latest change
per key by message position, regardless of batch boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.rows import any_null, is_deleted
from rowrelay.model import DELETED, POSITION_COLUMNS, SOURCE_MS, MessageFormat
from rowrelay.operators.changes import (
    DeleteRule,
    apply_delete_rule,
    envelopes_to_changes,
    for_target,
    ignore_unless,
    target_schema,
)
from rowrelay.operators.keys import with_key, with_key_from_sql
from rowrelay.operators.parsing import (
    STRING_MAP_TYPE,
    parse_envelopes,
    parse_events,
    with_payload,
)
from rowrelay.plans.inputs import (
    BARE,
    BUSINESS_COLUMNS,
    BUSINESS_FIELDS,
    CUSTOMER_EVENT_SCHEMA,
    CUSTOMER_ROW_SCHEMA,
    ENCODED_KEY,
    ENVELOPES,
    EXTRACT_MS,
    KEY,
    REPLICA,
    REPLICA_COLUMNS,
    SAVED_OFFSETS,
    STOCK,
    STOCK_KEYS,
    STOCK_REPLICA,
    STOCK_ROW,
    WRAPPED,
    JobWorkspace,
    customer_events,
    customer_image,
    read_extract,
)
from rowrelay.settings import ReplicationJob
from rowrelay.sources.feeds import EARLIEST, Start
from rowrelay.sources.offsets import consumer_offsets
from rowrelay.sources.tables import read_table
from rowrelay.streaming import merging
from rowrelay.streaming.replication import Replicator
from rowrelay.streaming.stream import subscribe

# The latest offsets of an empty topic, so every stored message is treated as new.
_START_FROM_BEGINNING: Start = {}


def flagged_changes(messages: DataFrame) -> DataFrame:
    """Build changes for a soft-delete replica that stores every event with its metadata."""
    return for_target(customer_events(messages), REPLICA_COLUMNS)


def live_changes(messages: DataFrame) -> DataFrame:
    """Build changes for a table with the source's columns, skipping deletes."""
    events = with_key(
        parse_events(messages, CUSTOMER_EVENT_SCHEMA), ENCODED_KEY, ENCODED_KEY
    )
    return for_target(
        apply_delete_rule(events, DeleteRule.SKIP_FLAGGED), CUSTOMER_ROW_SCHEMA.names
    )


def mirror_changes(messages: DataFrame) -> DataFrame:
    """Build changes for a table of business columns, applying deletes as hard deletes."""
    events = customer_events(messages, [KEY, *BUSINESS_COLUMNS, DELETED])
    return for_target(
        apply_delete_rule(events, DeleteRule.REMOVE), [KEY, *BUSINESS_COLUMNS]
    )


def replicate_with_metadata(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the main job: upsert every customer event, with its metadata, into the replica.

    The table is seeded from the stored replica. Each event overwrites the whole row, including
    nulls. Deleted customers are soft-deleted, so consumers can distinguish them from unknown ones.
    """
    replica = read_table(spark, data_dir, REPLICA)
    workspace = JobWorkspace(spark, work_dir)
    return _run_replication(
        workspace, data_dir, WRAPPED, flagged_changes, starting_rows=replica
    )


def replicate_live_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Populate a table of business columns from new events that are not flagged as deleted.

    For consumers that need the source column names and no metadata. Events with a null delete flag
    are also skipped. Rows are never removed, so a deleted customer keeps their last active values.
    """
    workspace = JobWorkspace(spark, work_dir)
    return _run_replication(
        workspace,
        data_dir,
        WRAPPED,
        live_changes,
        keys=[ENCODED_KEY],
        start=_START_FROM_BEGINNING,
    )


def replicate_bare_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Populate a table from new unwrapped create, update and snapshot read events.

    The table has the event's ten columns, with ID decoded in place by the SQL function. Other
    operations, including deletes, are skipped regardless of the delete flag.
    """

    def to_changes(messages: DataFrame) -> DataFrame:
        events = parse_events(messages, CUSTOMER_EVENT_SCHEMA, MessageFormat.BARE)
        keyed_events = with_key_from_sql(events, ENCODED_KEY, ENCODED_KEY)
        marked_events = apply_delete_rule(keyed_events, DeleteRule.SKIP_BY_OPERATION)
        return for_target(marked_events, CUSTOMER_EVENT_SCHEMA.names)

    workspace = JobWorkspace(spark, work_dir)
    return _run_replication(
        workspace,
        data_dir,
        BARE,
        to_changes,
        keys=[ENCODED_KEY],
        start=_START_FROM_BEGINNING,
    )


def replicate_applying_deletes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the source with hard deletes. A later event can reinsert a deleted customer.

    The mirror is seeded with the replica's active customers and holds the key and business columns.
    """
    mirror = _read_live_customers(spark, data_dir)
    workspace = JobWorkspace(spark, work_dir)
    return _run_replication(
        workspace, data_dir, WRAPPED, mirror_changes, starting_rows=mirror
    )


def replicate_ignoring_stale(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate in source-time order, so a late or resent change never overwrites a newer row.

    The table is seeded from the stored replica. A null source time sorts as the oldest. On ties,
    an event takes precedence over the stored row, and a later position over an earlier one.
    """
    replica = read_table(spark, data_dir, REPLICA)
    order = [SOURCE_MS, *POSITION_COLUMNS]
    workspace = JobWorkspace(spark, work_dir)
    return _run_replication(
        workspace,
        data_dir,
        WRAPPED,
        flagged_changes,
        starting_rows=replica,
        order=order,
    )


def replicate_envelopes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the source from before and after images, applying deletes and primary key changes.

    Only envelopes carry the old key after a key change, so only this mirror can delete the old row.
    It starts empty and holds the key and business columns.
    """

    def to_changes(messages: DataFrame) -> DataFrame:
        return envelopes_to_changes(
            parse_envelopes(messages, CUSTOMER_ROW_SCHEMA), customer_image, [KEY]
        )

    workspace = JobWorkspace(spark, work_dir)
    return _run_replication(workspace, data_dir, ENVELOPES, to_changes)


def start_from_saved_offsets(
    spark: SparkSession,
    data_dir: str,
    consumer: str = "replicator",
    work_dir: str | None = None,
) -> DataFrame:
    """Resume from the saved offsets of `consumer`, applying only unread messages to the replica.

    Partitions with no saved offset are read from the beginning.
    """
    start = consumer_offsets(read_table(spark, data_dir, SAVED_OFFSETS), consumer)
    replica = read_table(spark, data_dir, REPLICA)
    workspace = JobWorkspace(spark, work_dir)
    return _run_replication(
        workspace,
        data_dir,
        WRAPPED,
        flagged_changes,
        starting_rows=replica,
        start=start,
    )


def bootstrap_then_catch_up(
    spark: SparkSession,
    data_dir: str,
    extract_ms: int = EXTRACT_MS,
    work_dir: str | None = None,
) -> DataFrame:
    """Bootstrap a mirror from the full extract, then apply the changes made since it was taken.

    Use this to initialize a replica when the topic no longer retains the full history. Events with
    an earlier or null source time are skipped, and deletes remove rows. `origin` indicates whether
    a row came from the extract or the topic.
    """

    def to_changes(messages: DataFrame) -> DataFrame:
        events = apply_delete_rule(customer_events(messages), DeleteRule.REMOVE)
        incremental_events = ignore_unless(events, F.col(SOURCE_MS) >= extract_ms)
        return for_target(
            incremental_events.withColumn("origin", F.lit("topic")),
            [KEY, *BUSINESS_COLUMNS, "origin"],
        )

    extract = read_extract(spark, data_dir).withColumn("origin", F.lit("extract"))
    workspace = JobWorkspace(spark, work_dir)
    return _run_replication(
        workspace, data_dir, WRAPPED, to_changes, starting_rows=extract
    )


def replicate_stock_from_settings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate the stock table from settings alone, with a composite key, decimals and hard deletes.

    Uses the same code path as the `replicate` command, with the table seeded from the stock replica.
    Costs are rounded to four decimal places, and are null if they cannot be decoded or overflow.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, STOCK)
    settings = {
        "source": {"type": "folder", "path": feed.path, "options": feed.options},
        "shape": "wrapped",
        "schema": STOCK_ROW.toDDL(),
        "columns": {
            "sku": "SKU",
            "warehouse": "WAREHOUSE",
            "quantity": "QUANTITY",
            "unit_cost": {"field": "UNIT_COST", "decode": "decimal(38,4)"},
        },
        "keys": STOCK_KEYS,
        "deletes": "remove",
        "target": {"type": "parquet", "path": workspace.path("table")},
        "checkpoint": workspace.checkpoint,
    }
    job = ReplicationJob(spark, settings)
    workspace.loaded_table(read_table(spark, data_dir, STOCK_REPLICA), STOCK_KEYS)
    return job.run().read()


def replicate_with_batch_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate non-deleted rows in daily batches and return the batch log, including empty batches.

    Each day reports the messages `received`, those `to_write` after filtering, the `keys_written`,
    the resulting `table_rows` and the `outcome`, which distinguishes an idle feed from a stopped job.
    """
    workspace = JobWorkspace(spark, work_dir)
    batch_log = workspace.batch_log()
    feed = workspace.daily_feed(data_dir, empty_days=True)
    changes = subscribe(feed, workspace.checkpoint).transform(live_changes)
    table = workspace.empty_table(
        target_schema(changes.rows), [ENCODED_KEY], order_by=()
    )
    Replicator(table, batch_log, count_table=True).run(changes)
    return batch_log.read().selectExpr(
        "date(label) AS batch_day",
        "received",
        "to_write",
        "keys_written",
        "table_rows",
        "outcome",
    )


def batch_change_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror the source in daily batches and return each day's net inserts, updates and deletes.

    Downstream consumers get one row per customer with a net change that day, holding the new values
    or, for a delete, the last known values. Changes that cancel out produce no row.
    """
    workspace = JobWorkspace(spark, work_dir)
    mirror = workspace.loaded_table(_read_live_customers(spark, data_dir), order_by=())
    feed = workspace.daily_feed(data_dir)
    changes = subscribe(feed, workspace.checkpoint).transform(mirror_changes)
    change_feed = merging.publish_net_changes(
        changes, mirror, workspace.path("change_feed")
    )
    batch_day_expr = "date(batch_label) AS batch_day"
    return change_feed.read().selectExpr(
        batch_day_expr, KEY, "change_type", *BUSINESS_COLUMNS
    )


def merge_sparse_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply partial updates, keeping the stored value for any field absent from the payload.

    A delete sets only the delete flag, so the customer's last values are preserved.
    """
    columns = [*BUSINESS_COLUMNS, DELETED]

    def to_changes(messages: DataFrame) -> DataFrame:
        # A non-null value implies the field was sent. Only nulls are ambiguous: explicit or omitted.
        events = customer_events(messages, [KEY, *columns])
        not_deleted = ~is_deleted()
        events = with_payload(
            events,
            "sent",
            STRING_MAP_TYPE,
            only_if=not_deleted & any_null(BUSINESS_COLUMNS),
        )
        update_conditions = {
            column: not_deleted
            & F.expr(f"{column} IS NOT NULL OR map_contains_key(sent, '{field}')")
            for column, field in zip(BUSINESS_COLUMNS, BUSINESS_FIELDS)
        }
        return merging.with_column_positions(
            events, update_conditions | {DELETED: F.lit(True)}
        )

    workspace = JobWorkspace(spark, work_dir)
    replica = read_table(spark, data_dir, REPLICA).select(KEY, *columns)
    replica_with_positions = merging.with_column_positions(
        replica, dict.fromkeys(columns, F.lit(True))
    )
    table = workspace.loaded_table(replica_with_positions, order_by=())
    feed = workspace.stored_feed(data_dir, WRAPPED)
    merging.merge_partial_updates(
        subscribe(feed, workspace.checkpoint).transform(to_changes), table
    )
    return table.read().select(KEY, *columns)


def replicate_evolving_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate with schema evolution, adding new source columns to the table as they appear.

    An undeclared field named like a source column (uppercase letters, digits and underscores)
    becomes a string column. Returns the key, `field_name` and `value_text` of each such stored value.
    """

    def to_changes(messages: DataFrame) -> DataFrame:
        events = merging.with_extra_members(
            customer_events(messages), CUSTOMER_EVENT_SCHEMA
        )
        return for_target(events, [*REPLICA_COLUMNS, merging.EXTRA])

    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, WRAPPED)
    stream = subscribe(feed, workspace.checkpoint).transform(to_changes)
    table = workspace.empty_table(target_schema(stream.rows.drop(merging.EXTRA)))
    merging.replicate_with_schema_evolution(
        stream, Replicator(table, workspace.batch_log())
    )
    return merging.unpivot_added_columns(table.read(), [KEY])


def _read_live_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, REPLICA)
        .filter(~is_deleted())
        .select(KEY, *BUSINESS_COLUMNS)
    )


def _run_replication(
    workspace: JobWorkspace,
    data_dir: str,
    topic: str,
    to_changes: Callable[[DataFrame], DataFrame],
    *,
    keys: Sequence[str] = (KEY,),
    order: Sequence[str] = POSITION_COLUMNS,
    start: Start = EARLIEST,
    starting_rows: DataFrame | None = None,
) -> DataFrame:
    feed = workspace.stored_feed(data_dir, topic)
    changes = subscribe(feed, workspace.checkpoint, start).transform(to_changes)
    if starting_rows is None:
        table = workspace.empty_table(target_schema(changes.rows), keys, order)
    else:
        table = workspace.loaded_table(starting_rows, keys, order)
    Replicator(table, workspace.batch_log()).run(changes)
    return table.read()
