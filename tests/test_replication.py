"""Tests for streaming replication into a keyed table: conflict resolution and state after failures."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rowrelay.model import POSITION_COLUMNS, SOURCE_MS
from rowrelay.operators.changes import (
    DeleteRule,
    apply_delete_rule,
    for_target,
    target_schema,
)
from rowrelay.operators.schema_guard import SchemaMismatch, require_same_columns
from rowrelay.plans.inputs import KEY, JobWorkspace, customer_events
from rowrelay.plans.recovery import DrillFailure, FailingTarget
from rowrelay.sinks.target import NullKeyError
from rowrelay.streaming.replication import FailurePolicy, Replicator
from rowrelay.streaming.stream import subscribe
from tests.support import make_feed, make_message, rows, wrapped

# Each email holds its event's offset, so assertions can identify which event was retained.
CHANGE_LOG = [
    wrapped(0, 1, "0", "r", 100),
    wrapped(1, 2, "1", "c", 110),
    wrapped(2, 1, "2", "u", 120),
    wrapped(3, 2, "3", "d", 130, "true"),
    wrapped(4, 3, "4", "c", 140, None),
    wrapped(5, 4, "5", "d", 150, "true"),
    wrapped(6, 5, "6", "c", 160),
    wrapped(7, 5, "7", "d", 170, "true"),
    wrapped(8, 5, None, "c", 170),
    wrapped(9, 1, "9", "u", 105),
]
THREE_BATCHES = [
    [wrapped(n, n, "own"), wrapped(n, 9, str(n), partition=1)] for n in range(3)
]


class Replication:
    """Test harness with an empty target table, a batch log and a change stream over the given batches."""

    def __init__(self, spark, batches, rule=DeleteRule.FLAG, order=POSITION_COLUMNS):
        def to_changes(messages):
            events_df = apply_delete_rule(customer_events(messages), rule)
            return for_target(events_df, [KEY, "email", SOURCE_MS])

        workspace = JobWorkspace(spark)
        self.changes = subscribe(
            make_feed(spark, *batches), workspace.checkpoint
        ).transform(to_changes)
        self.table = workspace.empty_table(
            target_schema(self.changes.rows), order_by=order
        )
        self.log = workspace.batch_log()

    def run(self, target=None, **options) -> "Replication":
        Replicator(target or self.table, self.log, **options).run(self.changes)
        return self

    def emails(self) -> dict:
        return dict(self.table.read().select(KEY, "email").collect())

    def attempts(self) -> list[tuple]:
        return [
            row[1:]
            for row in rows(self.log.attempts().select("entry", "batch_id", "outcome"))
        ]


@pytest.mark.parametrize(
    ("rule", "order", "survivors"),
    [
        (DeleteRule.FLAG, POSITION_COLUMNS, {1: "9", 2: "3", 3: "4", 4: "5", 5: None}),
        (DeleteRule.SKIP_FLAGGED, POSITION_COLUMNS, {1: "9", 2: "1", 5: None}),
        (
            DeleteRule.SKIP_BY_OPERATION,
            POSITION_COLUMNS,
            {1: "9", 2: "1", 3: "4", 5: None},
        ),
        (DeleteRule.REMOVE, (), {1: "9", 3: "4", 5: None}),
        (
            DeleteRule.FLAG,
            [SOURCE_MS, *POSITION_COLUMNS],
            {1: "2", 2: "3", 3: "4", 4: "5", 5: None},
        ),
    ],
)
def test_delete_rule_and_ordering_determine_final_rows(spark, rule, order, survivors):
    assert (
        Replication(spark, [CHANGE_LOG[:3], CHANGE_LOG[3:]], rule, order).run().emails()
        == survivors
    )


@settings(max_examples=3)
@given(log=st.permutations(CHANGE_LOG + CHANGE_LOG[:4]), split_index=st.integers(1, 9))
@example(log=CHANGE_LOG[::-1], split_index=7)
def test_position_ordering_is_independent_of_delivery_order_duplicates_and_batching(
    spark, log, split_index
):
    replication = Replication(
        spark, [log[:split_index], log[split_index:]], DeleteRule.REMOVE
    )
    assert replication.run().emails() == {1: "9", 3: "4", 5: None}


@pytest.mark.parametrize("buckets", [1, 32])
def test_logs_metrics_for_every_batch_and_skips_empty_writes(spark, buckets):
    invalid_messages = [make_message(20, None), make_message(21, b"{")]
    batches = [[*CHANGE_LOG, CHANGE_LOG[0], *invalid_messages], [], invalid_messages]
    replication = Replication(spark, batches, DeleteRule.SKIP_FLAGGED)
    replication.table.rebucket(buckets)
    initial_version = replication.table.snapshot().number
    replication.run(count_table=True)
    assert rows(replication.log.read().drop("label", "error")) == [
        (0, "written", 13, 2, 7, 3, 3),
        (1, "empty", 0, 0, 0, 0, 3),
        (2, "written", 2, 2, 0, 0, 3),
    ]
    assert replication.table.snapshot().number == initial_version + 1


@pytest.mark.parametrize(
    "takes_effect", [False, True], ids=["before_write", "after_write"]
)
def test_failed_batch_stays_uncommitted_and_is_replayed(spark, takes_effect):
    replication = Replication(spark, THREE_BATCHES, order=())
    with pytest.raises(DrillFailure):
        replication.run(FailingTarget(replication.table, 2, takes_effect))
    assert replication.emails()[9] == ("1" if takes_effect else "0")
    assert replication.run().emails() == {0: "own", 1: "own", 2: "own", 9: "2"}
    assert replication.attempts() == [
        (0, "written"),
        (1, "failed"),
        (1, "written"),
        (2, "written"),
    ]
    assert replication.log.read().count() == 3


def test_skip_policy_logs_error_and_drops_only_failed_batch(spark):
    replication = Replication(spark, THREE_BATCHES)
    replication.run(
        FailingTarget(replication.table, 2, False), on_error=FailurePolicy.SKIP
    )
    assert replication.run().emails() == {0: "own", 2: "own", 9: "2"}
    failed_df = (
        replication.log.read().filter("outcome = 'failed'").select("batch_id", "error")
    )
    assert rows(failed_df) == [(1, "DrillFailure: write 2 was made to fail")]


def test_stop_policy_fails_on_null_keys_before_writing_batch(spark):
    invalid_batch = [wrapped(5, 5, "x"), make_message(6, b"{}"), wrapped(7, 2**63)]
    replication = Replication(
        spark, [[wrapped(0, 1, "a")], invalid_batch, [wrapped(9, 9, "z")]]
    )
    for _ in range(2):
        with pytest.raises(NullKeyError):
            replication.run(on_keyless=FailurePolicy.STOP, on_error=FailurePolicy.SKIP)
    assert replication.emails() == {1: "a"}
    reports_df = replication.log.read().select("batch_id", "outcome", "keyless")
    assert rows(reports_df) == [(0, "written", 0), (1, "failed", 2)]


def test_schema_check_uses_current_target_and_batch_replays_after_fix(spark):
    replication = Replication(spark, [[], [wrapped(0, 1, "a")]])
    layout = replication.table.layout()
    replication.table.add_columns(StructType.fromDDL("phone string"))
    with pytest.raises(
        SchemaMismatch, match=r"in \[phone string\]; batch: .*; target: "
    ):
        replication.run()
    assert replication.emails() == {}
    replication.table.reset(layout)
    assert replication.run().emails() == {1: "a"}
    assert replication.attempts() == [(0, "empty"), (1, "failed"), (1, "written")]


def test_schema_check_ignores_only_column_order_and_nullability(spark):
    target_struct = StructType.fromDDL("id bigint, email string")
    for ddl in ("email string, id bigint", "id bigint not null, email string"):
        require_same_columns(StructType.fromDDL(ddl), target_struct)
    mismatched_ddls = ["ID bigint, email string", "id int, email string", "id bigint"]
    for mismatched_ddl in (*mismatched_ddls, "id bigint, email string, phone string"):
        with pytest.raises(SchemaMismatch):
            require_same_columns(StructType.fromDDL(mismatched_ddl), target_struct)
