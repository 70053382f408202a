"""Replication recovery jobs: restarts, failed writes, invalid messages and incompatible targets.

The fault-injection jobs deliberately fail a write to show the state each failure policy produces.
"""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.model import ARRIVAL_TS, MESSAGE_SCHEMA, POSITION_COLUMNS, VALUE
from rowrelay.operators.changes import for_target, target_schema
from rowrelay.operators.keys import with_key
from rowrelay.operators.validation import (
    REASON,
    parse_alternate_format_events,
    validate_events,
)
from rowrelay.plans.inputs import (
    BUSINESS_COLUMNS,
    BUSINESS_FIELDS,
    CUSTOMER_EVENT_SCHEMA,
    CUSTOMER_ROW_SCHEMA,
    ENCODED_KEY,
    KEY,
    REPLICA,
    REPLICA_COLUMNS,
    WRAPPED,
    JobWorkspace,
)
from rowrelay.plans.replication import flagged_changes
from rowrelay.scratch import Scratch
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout, NullKeyError, Target
from rowrelay.sources.feeds import EARLIEST, LATEST
from rowrelay.sources.replay import ReplayFeed
from rowrelay.sources.tables import read_table, read_topic
from rowrelay.streaming.replication import FailurePolicy, Replicator
from rowrelay.streaming.routing import replicate_with_quarantine
from rowrelay.streaming.stream import Batch, subscribe


class DrillFailure(OSError):
    """Simulated sink error raised by the fault-injection jobs."""


@dataclass
class FailingTarget(Target):
    """Keyed table wrapper that fails write number `fail_at`, before or after applying it."""

    table: KeyedTable
    fail_at: int
    takes_effect: bool
    writes: int = 0

    def layout(self) -> Layout:
        return self.table.layout()

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, rows: DataFrame) -> None:
        self.writes += 1
        should_fail = self.writes == self.fail_at
        if self.takes_effect or not should_fail:
            self.table.merge(rows)
        if should_fail:
            raise DrillFailure(f"write {self.writes} was made to fail")


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stopped_on: date = date(2025, 3, 7),
    work_dir: str | None = None,
) -> DataFrame:
    """Replicate up to `stopped_on`, stop, then resume from the checkpoint in a second run.

    The second run requests the latest offsets, but the checkpoint takes precedence. Returns the
    table, with the `run_no` that last wrote each row.
    """
    workspace = JobWorkspace(spark, work_dir)
    messages = read_topic(spark, data_dir, WRAPPED)
    before_stop = F.to_date(ARRIVAL_TS) < stopped_on
    schema = target_schema(_changes_with_run_no(messages, 0))
    table = workspace.empty_table(schema, order_by=["run_no", *POSITION_COLUMNS])
    feed = ReplayFeed(spark, workspace.path(WRAPPED))
    for run_no, arrival_filter, start in (
        (1, before_stop, EARLIEST),
        (2, ~before_stop, LATEST),
    ):
        if feed.additions < run_no:
            feed.add_by_offset(messages.filter(arrival_filter), batches=2)
        if feed.additions == run_no:
            changes = subscribe(feed, workspace.checkpoint, start).transform(
                _changes_with_run_no, run_no
            )
            Replicator(table, workspace.batch_log()).run(changes)
    return table.read()


def replay_failed_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Inject a failure between writing and committing the third daily batch, then restart.

    The second run replays that batch without losing or duplicating rows. Returns the table, with
    the `run_no` that last wrote each row.
    """
    workspace = JobWorkspace(spark, work_dir)
    messages = read_topic(spark, data_dir, WRAPPED)
    table = workspace.empty_table(
        target_schema(_changes_with_run_no(messages, 0)), order_by=()
    )
    feed = workspace.daily_feed(data_dir)
    first_run_marker = workspace.folder / "first_run_ended.json"
    replicator = Replicator(table, workspace.batch_log())
    if not first_run_marker.exists():
        changes = subscribe(feed, workspace.checkpoint).transform(
            _changes_with_run_no, 1
        )
        with suppress(DrillFailure):
            changes.for_each_batch(
                _make_failing_batch_handler(replicator, 2, takes_effect=True)
            )
        first_run_marker.write_json({})
    replicator.run(
        subscribe(feed, workspace.checkpoint).transform(_changes_with_run_no, 2)
    )
    return table.read()


def replicate_skipping_failed_batches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Inject a failure into the second daily batch, which the SKIP policy logs and never retries.

    Shows the data loss caused by continuing on error. Returns the table built from the other batches.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.daily_feed(data_dir)
    changes = subscribe(feed, workspace.checkpoint).transform(flagged_changes)
    table = workspace.empty_table(target_schema(changes.rows), order_by=())
    replicator = Replicator(table, workspace.batch_log(), on_error=FailurePolicy.SKIP)
    changes.for_each_batch(
        _make_failing_batch_handler(replicator, 1, takes_effect=False)
    )
    return table.read()


def replicate_strict_keys(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate in daily batches, stopping before writing the first batch that has a null key.

    Tombstones are filtered out first. The batch log records the failed batch and its number of
    null-key messages. Returns the final state of the replica.
    """
    workspace = JobWorkspace(spark, work_dir)
    table = workspace.loaded_table(read_table(spark, data_dir, REPLICA), order_by=())
    changes = subscribe(workspace.daily_feed(data_dir), workspace.checkpoint).transform(
        lambda messages: flagged_changes(messages.filter(F.col(VALUE).isNotNull()))
    )
    with suppress(NullKeyError):
        Replicator(table, workspace.batch_log(), on_keyless=FailurePolicy.STOP).run(
            changes
        )
    return table.read()


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate valid messages and quarantine invalid ones, so none fails the job or is lost.

    The quarantine table keeps the original bytes. Returns the position, size and `reason` of each
    quarantined message; see `validate_events` for the possible reasons.
    """
    _, quarantine = _replicate_or_quarantine(JobWorkspace(spark, work_dir), data_dir)
    value_bytes = F.length(VALUE).cast("bigint").alias("value_bytes")
    return quarantine.read().select(*POSITION_COLUMNS, REASON, value_bytes)


def recover_quarantined_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate with a quarantine, then reprocess messages rejected for using another topic's format.

    Each is upserted with its original position, so it never overwrites a later change, and an
    envelope that changes the key deletes the old row. Messages with an invalid key or field stay
    rejected; the others get the reason "recovered" in the quarantine table. Returns the target table.
    """
    table, quarantine = _replicate_or_quarantine(
        JobWorkspace(spark, work_dir), data_dir
    )
    recoverable_events = parse_alternate_format_events(
        quarantine.read(), CUSTOMER_ROW_SCHEMA, ENCODED_KEY
    )
    with Scratch(spark) as scratch:
        events = scratch.keep(recoverable_events)
        table.upsert(
            for_target(events, dict(zip(REPLICA_COLUMNS, CUSTOMER_EVENT_SCHEMA.names)))
        )
        quarantine.upsert(
            events.select(*MESSAGE_SCHEMA.names, F.lit("recovered").alias(REASON))
        )
    return table.read()


def _replicate_or_quarantine(
    workspace: JobWorkspace, data_dir: str
) -> tuple[KeyedTable, KeyedTable]:
    def validate_messages(messages: DataFrame) -> DataFrame:
        events = validate_events(
            messages,
            CUSTOMER_EVENT_SCHEMA,
            lambda df: with_key(df, ENCODED_KEY, KEY),
            [KEY],
        )
        renamed = events.withColumnsRenamed(
            dict(zip(BUSINESS_FIELDS, BUSINESS_COLUMNS))
        )
        return renamed.select(*MESSAGE_SCHEMA.names, *REPLICA_COLUMNS, REASON)

    feed = workspace.stored_feed(data_dir, WRAPPED, MESSAGE_SCHEMA.names)
    stream = subscribe(feed, workspace.checkpoint).transform(validate_messages)
    table = workspace.empty_table(stream.rows.select(*REPLICA_COLUMNS).schema)
    replicator = Replicator(table, workspace.batch_log())
    return table, replicate_with_quarantine(
        stream, replicator, workspace.path("quarantine")
    )


def _changes_with_run_no(messages: DataFrame, run_no: int) -> DataFrame:
    return flagged_changes(messages).withColumn("run_no", F.lit(run_no))


def _make_failing_batch_handler(
    replicator: Replicator, batch_id: int, takes_effect: bool
) -> Callable[[Batch], None]:
    """Return a batch handler that behaves like `replicator` but fails the write for `batch_id`."""
    failing_replicator = replace(
        replicator, target=FailingTarget(replicator.target, 1, takes_effect)
    )
    return lambda batch: (
        failing_replicator if batch.id == batch_id else replicator
    ).handle(batch)
