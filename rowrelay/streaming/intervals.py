"""Maintain tables of source-time intervals per key, updating them when late events arrive.

Events with a null key or source time are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.clock import period_number
from rowrelay.functions.rows import is_deleted
from rowrelay.model import POSITION_COLUMNS, REMOVE, SOURCE_MS
from rowrelay.operators.changes import keyed_only, latest_per_key
from rowrelay.operators.ordered import Timelines, after, before, with_running
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout
from rowrelay.streaming.stream import Batch, Stream


def maintain_sessions(
    events: Stream, keys: Sequence[str], gap_ms: int, path: str
) -> KeyedTable:
    """Sessionize each key's events, storing start_ms, end_ms and changes for each session.

    Consecutive events at most `gap_ms` apart belong to the same session. Events are first
    pre-aggregated to one span per key and `gap_ms` window, which greatly reduces most hot keys.
    The spans are then merged with each other and with the stored sessions.
    """

    def aggregate_spans(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys, period_number(F.col(SOURCE_MS), gap_ms).alias("period"))
            .agg(
                F.expr(f"min({SOURCE_MS}) AS start_ms"),
                F.expr(f"max({SOURCE_MS}) AS end_ms"),
                F.expr("count(*) AS changes"),
            )
            .drop("period")
        )

    required_cols = [*keys, SOURCE_MS]
    valid_events = events.transform(keyed_only, required_cols).select(
        *POSITION_COLUMNS, *required_cols
    )
    layout = Layout(aggregate_spans(valid_events.rows).schema, [*keys, "start_ms"])
    sessions = KeyedTable.open_or_create(events.spark, path, layout)

    def process_batch(batch: Batch) -> None:
        new_df, row_count = batch.scratch.keep_counted(
            aggregate_spans(batch.rows).withColumn("is_new", F.lit(True))
        )
        timelines = Timelines.of(
            new_df, row_count, keys, ["start_ms", "is_new"], batch.scratch
        )
        combined_df = _tagged_union(
            sessions.snapshot().lookup(new_df.select(*keys)), new_df
        )
        combined_df = (
            batch.scratch.keep(combined_df) if timelines.sliced else combined_df
        )
        sessions.merge(_merge_spans(combined_df, timelines, gap_ms), batch.token)

    valid_events.for_each_batch(process_batch, once_per_position=True)
    return sessions


def maintain_history(
    events: Stream, keys: Sequence[str], value_cols: Sequence[str], path: str
) -> KeyedTable:
    """Maintain SCD Type 2 history: one valid_from_ms to valid_to_ms interval per key and source time.

    Ties on source time are resolved by the latest position. Deletes are stored too, flagged as
    `deleted`, because a late event's interval may need to end at one. Each batch recomputes only
    the intervals of its keys that extend past its earliest event, and writes those that change.
    """
    version_keys = [*keys, "valid_from_ms"]
    versions = events.transform(keyed_only, [*keys, SOURCE_MS]).select(
        *keys,
        F.expr(f"{SOURCE_MS} AS valid_from_ms"),
        F.expr("CAST(NULL AS BIGINT) AS valid_to_ms"),
        *value_cols,
        is_deleted().alias("deleted"),
        *POSITION_COLUMNS,
    )
    history = KeyedTable.open_or_create(
        events.spark, path, Layout(versions.rows.schema, version_keys)
    )

    def process_batch(batch: Batch) -> None:
        latest_df = latest_per_key(batch.rows, version_keys)
        new_df, earliest_ms = batch.scratch.keep_measured(
            latest_df, F.min("valid_from_ms")
        )
        stored_df = history.snapshot().lookup(new_df.select(*keys))
        valid_to_ms = F.col("valid_to_ms")
        affected_df = stored_df.filter(
            valid_to_ms.isNull() | (valid_to_ms > earliest_ms)
        )
        timeline_df = with_running(
            latest_per_key(_tagged_union(affected_df, new_df), version_keys),
            keys,
            ["valid_from_ms"],
            batch.scratch,
            next_ms=after("nearest", "valid_from_ms"),
        )
        changed_df = timeline_df.filter("is_new OR NOT valid_to_ms <=> next_ms")
        history.merge(
            changed_df.withColumn("valid_to_ms", F.col("next_ms")), batch.token
        )

    versions.for_each_batch(process_batch)
    return history


def _tagged_union(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    tagged_df = new_df.withColumn("is_new", F.lit(True))
    return stored_df.withColumn("is_new", F.lit(False)).unionByName(tagged_df)


def _merge_spans(spans_df: DataFrame, timelines: Timelines, gap_ms: int) -> DataFrame:
    """Return the sessions that new spans create or update, plus deletes for superseded sessions."""
    starts_session = f"reach_ms IS NULL OR start_ms > try_add(reach_ms, {gap_ms})"
    # Every span contributes to the session that contains it. A stored span that no longer starts
    # its session also emits a second row, which deletes the stored session.
    remove_flags = (
        "explode(if(is_new OR opens_ms IS NOT NULL, array(false), array(false, true)))"
    )
    return (
        timelines.with_running(spans_df, reach_ms=before("max", "end_ms"))
        .withColumn("opens_ms", F.expr(f"if({starts_session}, start_ms, NULL)"))
        .transform(timelines.with_running, opened_ms=before("max", "opens_ms"))
        .withColumn(REMOVE, F.expr(remove_flags))
        .withColumn(
            "start_ms", F.expr(f"if({REMOVE}, start_ms, coalesce(opens_ms, opened_ms))")
        )
        .groupBy(*timelines.keys, "start_ms", REMOVE)
        .agg(
            F.expr("max(end_ms) AS end_ms"),
            F.expr("sum(changes) AS changes"),
            F.expr("bool_or(is_new) AS altered"),
        )
        .filter(f"altered OR {REMOVE}")
    )
