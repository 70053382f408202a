"""Remove duplicate and no-op events from a stream. Events with a null key are dropped.

State is kept in tables instead of Spark's state store. The store sends all rows of a key through
one task, whereas these jobs can pre-aggregate or split a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowrelay.functions.clock import day_partition
from rowrelay.functions.rows import is_deleted, row_state
from rowrelay.model import OFFSET, OP, POSITION_COLUMNS, SOURCE_MS
from rowrelay.operators.changes import keyed_only
from rowrelay.operators.ordered import TIE_BREAK, Timelines, before, with_tie_break
from rowrelay.sinks.append_log import AppendLog
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout
from rowrelay.sources.feeds import RedeliveryScope
from rowrelay.streaming.stream import Batch, Stream

FINGERPRINT = "fingerprint"
SOURCE_DAY = "source_day"

_PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def deduplicate_changes(
    events: Stream, keys: Sequence[str], value_cols: Sequence[str], path: str
) -> AppendLog:
    """Append each change once to the log at `path`, even if it is resent late or at a new position.

    A change is identified by its key, source time, operation and `value_cols`. The log also serves
    as the deduplication state. It is partitioned by source day, and each batch reads fingerprints
    only for the days it contains.
    """
    dedup_cols = [*keys, SOURCE_MS, OP, *value_cols]
    derived_cols = [
        _fingerprint(F.struct(*dedup_cols)),
        day_partition(F.col(SOURCE_MS)).alias(SOURCE_DAY),
    ]
    changes = events.transform(keyed_only, keys).select(*dedup_cols, *derived_cols)
    log = AppendLog(events.spark, path, changes.rows.schema, partition_by=[SOURCE_DAY])

    def process_batch(batch: Batch) -> None:
        distinct_df, days = batch.scratch.keep_measured(
            batch.rows.distinct(), F.collect_set(SOURCE_DAY)
        )
        logged_df = log.read_partitions(days).select(FINGERPRINT)
        # Semi-join first so that Spark can broadcast a small batch instead of shuffling a large log.
        duplicates_df = logged_df.join(distinct_df, FINGERPRINT, "left_semi")
        log.append(
            distinct_df.join(duplicates_df, FINGERPRINT, "left_anti"), batch.token
        )

    changes.for_each_batch(process_batch)
    return log


def suppress_unchanged(
    events: Stream, keys: Sequence[str], value_cols: Sequence[str], path: str
) -> AppendLog:
    """Emit each key's first event and every later event that changes its row state.

    Batches are ordered by arrival, and events within a batch by position. The log of emitted
    events and a fingerprint of each key's current row are stored under `path`.
    """
    columns = [*POSITION_COLUMNS, *keys, *value_cols, is_deleted().alias("is_deleted")]
    states = events.transform(keyed_only, keys).select(
        *columns, _fingerprint(row_state(value_cols))
    )
    log = AppendLog(events.spark, f"{path}/passed", states.rows.schema)
    layout = Layout(states.rows.select(*keys, FINGERPRINT).schema, keys)
    state_table = KeyedTable.open_or_create(events.spark, f"{path}/current", layout)

    def process_batch(batch: Batch) -> None:
        if not log.holds(batch.token):
            df, row_count = batch.scratch.keep_counted(with_tie_break(batch.rows))
            # Stored state has a null position, so it sorts before the batch's events.
            stored_df = state_table.snapshot().lookup(df.select(*keys))
            timelines = Timelines.of(
                df, row_count, keys, [*POSITION_COLUMNS, TIE_BREAK], batch.scratch
            )
            timeline_df = timelines.with_running(
                df.unionByName(stored_df, allowMissingColumns=True),
                earlier=before("nearest", FINGERPRINT),
            )
            changed_df = timeline_df.filter(
                f"{OFFSET} IS NOT NULL AND NOT {FINGERPRINT} <=> earlier"
            )
            log.append(changed_df, batch.token)
        state_table.upsert(log.last_batch(), batch.token)

    # Within a batch, a duplicate sorts right after its original and is dropped like any other no-op.
    states.for_each_batch(
        process_batch,
        once_per_position=events.feed.repeats is RedeliveryScope.ANY_BATCH,
    )
    return log


def _fingerprint(struct_col: Column) -> Column:
    """Return the SHA-256 hash of a struct's JSON, serialized so that distinct values stay distinct."""
    return F.unhex(
        F.sha2(F.to_json(struct_col, _PRECISE_TIMESTAMP_OPTIONS), 256)
    ).alias(FINGERPRINT)
