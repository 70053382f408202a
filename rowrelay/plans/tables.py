"""Create, read, rebuild and maintain the keyed customer table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.clock import midnight_ms
from rowrelay.functions.rows import is_deleted
from rowrelay.model import DELETED, OP, POSITION_COLUMNS, READ, SOURCE_MS
from rowrelay.operators.changes import (
    for_target,
    keyed_only,
    latest_per_key,
    target_schema,
)
from rowrelay.operators.maintenance import find_archive_only_changes
from rowrelay.plans.inputs import (
    BUSINESS_COLUMNS,
    BUSINESS_FIELDS,
    CUSTOMER_ROW_SCHEMA,
    KEY,
    REPLICA,
    REPLICA_COLUMNS,
    WRAPPED,
    JobWorkspace,
    read_archive,
    read_extract,
)
from rowrelay.plans.replication import flagged_changes
from rowrelay.scratch import write_table
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout
from rowrelay.sources.offsets import highest_offsets
from rowrelay.sources.tables import (
    read_table,
    read_topic,
    repartition_if_small,
    union_all,
)
from rowrelay.streaming.replication import Replicator
from rowrelay.streaming.stream import subscribe

logger = logging.getLogger(__name__)


def create_keyed_table(
    spark: SparkSession, data_dir: str, buckets: int = 3
) -> DataFrame:
    """Create a hash-partitioned table and load the replica, then recreate it and load the extract.

    Returns the second load, with each row's bucket. No rows from the first load remain.
    """
    columns = ["ID_numeric", *BUSINESS_FIELDS, OP, DELETED]
    replica = read_table(spark, data_dir, REPLICA).select(
        KEY, *BUSINESS_COLUMNS, OP, DELETED
    )
    extract = read_extract(spark, data_dir).selectExpr("*", f"'{READ}'", "'false'")
    layout = Layout(replica.toDF(*columns).schema, columns[:1], buckets=buckets)
    path = JobWorkspace(spark).path("table")
    for df in (replica, extract):
        KeyedTable.create(spark, path, layout).upsert(df.toDF(*columns))
    return KeyedTable(spark, path).read(with_bucket=True)


def scan_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the replica, then read its active customers by path alone, as a consumer would.

    Soft-deleted rows and metadata columns are excluded, and the source column names are used.
    """
    path = JobWorkspace(spark).loaded_table(read_table(spark, data_dir, REPLICA)).path
    snapshot = KeyedTable(spark, path).snapshot()
    active_customers = snapshot.read().filter(~is_deleted())
    return active_customers.select(*snapshot.layout.keys, *BUSINESS_COLUMNS).toDF(
        *CUSTOMER_ROW_SCHEMA.names
    )


def purge_soft_deletes(
    spark: SparkSession, data_dir: str, before: date = date(2025, 2, 1)
) -> DataFrame:
    """Purge rows soft-deleted before the `before` date, so they do not accumulate indefinitely.

    Recent soft deletes are retained to guard against late changes, as are those with a null source
    time. Logs the number of rows purged and returns the table.
    """
    table = JobWorkspace(spark).loaded_table(read_table(spark, data_dir, REPLICA))
    purged_count = table.delete_where(
        is_deleted() & (F.col(SOURCE_MS) < midnight_ms(before))
    )
    logger.info("purged %d flagged rows from %s", purged_count, table.path)
    return table.read()


def rebucket_keyed_table(
    spark: SparkSession, data_dir: str, old_buckets: int = 3, new_buckets: int = 16
) -> DataFrame:
    """Redistribute a growing replica across more buckets, then continue upserting into it.

    Readers see the old layout until rebucketing completes. The extract is then upserted, and each
    row is returned with its `bucket`.
    """
    replica = read_table(spark, data_dir, REPLICA).select(KEY, *BUSINESS_COLUMNS)
    layout = Layout(replica.schema, [KEY], buckets=old_buckets)
    table = KeyedTable.create(spark, JobWorkspace(spark).path("table"), layout, replica)
    table.rebucket(new_buckets)
    table.upsert(read_extract(spark, data_dir))
    return table.read(with_bucket=True)


def rebuild_from_archive_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost replica in one batch run; `origin` indicates where each row came from.

    The highest offsets read are stored alongside the table. `get_next_offsets` converts them to
    starting offsets for resuming the stream.
    """
    workspace = JobWorkspace(spark)
    archive = read_archive(spark, data_dir)
    messages = read_topic(spark, data_dir, WRAPPED)
    archived_changes = for_target(
        find_archive_only_changes(archive, messages), REPLICA_COLUMNS
    )
    changes = archived_changes.withColumn("origin", F.lit("archive")).unionByName(
        flagged_changes(repartition_if_small(messages)).withColumn(
            "origin", F.lit("topic")
        )
    )
    layout = Layout(target_schema(changes), [KEY], POSITION_COLUMNS)
    latest_rows = latest_per_key(keyed_only(changes, [KEY]), [KEY])
    table = KeyedTable.create(spark, workspace.path("table"), layout, latest_rows)
    positions = archive.select(*POSITION_COLUMNS).union(
        messages.select(*POSITION_COLUMNS)
    )
    write_table(highest_offsets(positions), workspace.path("highest_offsets"))
    return table.read()


def read_during_upserts(
    spark: SparkSession,
    data_dir: str,
    keep_versions: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Replicate and expire old versions, then summarize each retained `version` as a reader sees it.

    A version is a snapshot of the table after a complete batch and is isolated from later writes.
    Returns each version's `stored_rows`, the `live_rows` among them, and its `newest_source_ms`.
    """
    workspace = JobWorkspace(spark, work_dir)
    table = workspace.loaded_table(read_table(spark, data_dir, REPLICA))
    table.keep_versions = keep_versions
    messages = subscribe(workspace.stored_feed(data_dir, WRAPPED), workspace.checkpoint)
    Replicator(table, workspace.batch_log()).run(messages.transform(flagged_changes))

    reader = KeyedTable(spark, table.path)
    retained_versions = range(reader.snapshot().number + 1)[-keep_versions:]
    versioned_rows = union_all(
        reader.snapshot(n).read().selectExpr("*", f"{n}L AS version")
        for n in retained_versions
    )
    return versioned_rows.groupBy("version").agg(
        F.expr("count(*) AS stored_rows"),
        F.count_if(~is_deleted()).alias("live_rows"),
        F.max(SOURCE_MS).alias("newest_source_ms"),
    )
