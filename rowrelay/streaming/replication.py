"""The main replication job: keep a keyed table in sync with a stream of changes."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowrelay.functions.rows import has_key, quoted
from rowrelay.model import IGNORE, POSITION_COLUMNS, REMOVE
from rowrelay.operators.schema_guard import require_same_columns
from rowrelay.sinks.batch_log import BatchLog, BatchReport
from rowrelay.sinks.target import Layout, NullKeyError, Target
from rowrelay.streaming.stream import Batch, Stream

EMPTY = "empty"
WRITTEN = "written"
FAILED = "failed"


class FailurePolicy(StrEnum):
    """How to handle a row or batch that cannot be written."""

    # Stop the stream without committing the batch, so that it is replayed on restart.
    STOP = "stop"
    # Record the failure in the batch log, skip the row or batch, and continue.
    SKIP = "skip"


@dataclass(frozen=True)
class Replicator:
    """Upserts batches into `target` and records a report for each in `log`.

    A batch contains the target's columns and the message position, and may flag changes in
    `_remove` and `_ignore` columns. Writes are idempotent, so replaying a batch after a crash
    is safe.
    """

    target: Target
    log: BatchLog
    on_keyless: FailurePolicy = FailurePolicy.SKIP
    on_error: FailurePolicy = FailurePolicy.STOP
    # Log the table's row count after each batch.
    count_table: bool = False

    def run(self, changes: Stream) -> None:
        changes.for_each_batch(self.handle)

    def handle(self, batch: Batch, is_empty: bool | None = None) -> None:
        """Write one batch. An empty batch is only logged, with no schema check or merge.

        Pass `is_empty` if it is already known, to avoid an extra read of the batch.
        """
        try:
            if is_empty is None:
                is_empty = batch.rows.isEmpty()
            metrics = _EMPTY_BATCH_METRICS if is_empty else self._write(batch)
        except Exception as error:
            null_key_count = error.count if isinstance(error, NullKeyError) else None
            message = f"{type(error).__name__}: {error}"
            self._report(batch, outcome=FAILED, keyless=null_key_count, error=message)
            if self.on_error == FailurePolicy.STOP or null_key_count:
                raise
        else:
            table_rows = self.target.row_count() if self.count_table else None
            self._report(batch, table_rows=table_rows, **metrics)

    def _write(self, batch: Batch) -> dict:
        changes_df = batch.rows
        layout = self.target.layout()
        metadata_cols = {*POSITION_COLUMNS, REMOVE, IGNORE} - set(layout.schema.names)
        require_same_columns(changes_df.drop(*metadata_cols).schema, layout.schema)
        if self.on_keyless == FailurePolicy.STOP:
            if null_key_count := changes_df.filter(
                _is_not_ignored(changes_df) & ~has_key(layout.keys)
            ).count():
                raise NullKeyError(null_key_count)
        observation = Observation()
        latest_df = _latest_change_per_key(changes_df, layout, observation)
        if layout.shuffles_by_bucket:
            # Materialize first: metrics observed before a shuffle can be lost or double-counted.
            latest_df = batch.scratch.keep(latest_df)
        self.target.merge(latest_df)
        return {"outcome": WRITTEN, **observation.get}

    def _report(self, batch: Batch, **metrics) -> None:
        self.log.record(BatchReport(batch.token, batch.id, batch.label, **metrics))


_EMPTY_BATCH_METRICS = dict(
    outcome=EMPTY, received=0, keyless=0, to_write=0, keys_written=0
)


def _is_not_ignored(changes_df: DataFrame) -> Column:
    return F.expr(f"NOT {IGNORE}" if IGNORE in changes_df.columns else "true")


def _latest_change_per_key(
    changes_df: DataFrame, layout: Layout, observation: Observation
) -> DataFrame:
    """Return the latest change for each key, collecting batch metrics in the same pass.

    The counts are shuffled with the rows and summed in the final stage, where Spark counts each
    task once even if executor loss forces it to recompute earlier stages.
    """
    is_keyed = has_key(layout.keys)
    should_apply = is_keyed & _is_not_ignored(changes_df)
    values = F.struct(
        *(quoted(c) for c in changes_df.columns if c not in (*layout.keys, IGNORE))
    )
    sort_key = F.when(
        should_apply, F.struct(*dict.fromkeys([*layout.order_by, *POSITION_COLUMNS]))
    )
    return (
        changes_df.groupBy(*layout.keys)
        .agg(
            F.max_by(values, sort_key).alias("_last"),
            F.expr("count(*) AS _received"),
            F.count_if(should_apply).alias("_applied"),
        )
        .observe(
            observation,
            F.expr("sum(_received) AS received"),
            F.sum(F.when(is_keyed, 0).otherwise(F.expr("_received"))).alias("keyless"),
            F.expr("sum(_applied) AS to_write"),
            F.expr("count(_last) AS keys_written"),
        )
        .filter("_last IS NOT NULL")
        .select(*layout.keys, "_last.*")
    )
