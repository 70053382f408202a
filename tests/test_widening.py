"""Tests for schema evolution: detecting new source columns and adding them to the replica."""

from rowrelay.operators.changes import for_target
from rowrelay.plans.inputs import (
    CUSTOMER_EVENT_SCHEMA,
    KEY,
    JobWorkspace,
    customer_events,
)
from rowrelay.streaming.merging import (
    EXTRA,
    replicate_with_schema_evolution,
    with_extra_members,
)
from rowrelay.streaming.replication import Replicator
from rowrelay.streaming.stream import Stream, subscribe
from tests.support import make_feed, make_message, rows, wrapped


def make_stream_and_replicator(spark, *batches: list) -> tuple[Stream, Replicator]:
    workspace = JobWorkspace(spark)
    changes = (
        subscribe(make_feed(spark, *batches), workspace.checkpoint)
        .transform(customer_events)
        .transform(with_extra_members, CUSTOMER_EVENT_SCHEMA)
        .transform(for_target, [KEY, EXTRA])
    )
    return changes, Replicator(
        workspace.empty_table(changes.rows.select(KEY).schema), workspace.batch_log()
    )


def test_batch_runs_one_spark_job_each_for_parse_shuffle_and_write(spark):
    changes, replicator = make_stream_and_replicator(
        spark, [wrapped(0, 1, TIER=1), wrapped(1, 2)]
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    initial_job_count = scheduler.numTotalJobs()
    replicate_with_schema_evolution(changes, replicator)
    assert scheduler.numTotalJobs() - initial_job_count == 3
    assert rows(replicator.target.read()) == [(1, "1"), (2, None)]


def test_all_keyed_changes_add_columns_and_only_zero_row_batches_log_as_empty(spark):
    # Synthetic records with no valid key: a tombstone, malformed JSON and a key that overflows bigint.
    keyless = [
        make_message(0, None),
        make_message(1, b"{"),
        wrapped(2, 2**63, UNKEYED=1),
    ]
    same_key_changes = [wrapped(3, 1, OLD="x"), wrapped(4, 1, NEW="y", UNSET=None)] * 2
    changes, replicator = make_stream_and_replicator(
        spark, [], keyless, same_key_changes
    )
    replicate_with_schema_evolution(changes, replicator)
    target_df = replicator.target.read()
    assert target_df.columns == [KEY, "added_NEW", "added_OLD", "added_UNSET"]
    assert rows(target_df) == [(1, "y", None, None)]
    assert rows(
        replicator.log.read().select("batch_id", "outcome", "received", "keyless")
    ) == [
        (0, "empty", 0, 0),
        (1, "written", 3, 3),
        (2, "written", 4, 0),
    ]
