"""Incremental aggregates that are updated after every batch, including for late events."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.clock import HOUR_MS, period_start_ms
from rowrelay.model import (
    CREATE,
    DELETE,
    OP,
    POSITION_COLUMNS,
    READ,
    REMOVE,
    SOURCE_MS,
    UPDATE,
)
from rowrelay.operators.changes import keyed_only
from rowrelay.operators.parsing import AFTER, BEFORE
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout
from rowrelay.streaming.merging import for_each_net_change
from rowrelay.streaming.stream import Batch, Stream

HOUR = "hour_start_ms"
ROW_COUNT = "row_count"

_OPS_BY_COUNT_COLUMN = {
    "n_creates": CREATE,
    "n_updates": UPDATE,
    "n_reads": READ,
    "n_deletes": DELETE,
}


def count_operations_hourly(events: Stream, path: str) -> KeyedTable:
    """Maintain a count of each operation per hour of source time in the table at `path`."""
    known_ops = ", ".join(f"'{code}'" for code in _OPS_BY_COUNT_COLUMN.values())

    def count_by_hour(df: DataFrame) -> DataFrame:
        return df.groupBy(HOUR).agg(
            *(
                F.expr(f"count_if({OP} = '{code}') AS {name}")
                for name, code in _OPS_BY_COUNT_COLUMN.items()
            ),
            F.expr(f"count(*) - count_if({OP} IN ({known_ops})) AS n_other"),
        )

    hour = period_start_ms(F.col(SOURCE_MS), HOUR_MS).alias(HOUR)
    hourly_events = events.select(*POSITION_COLUMNS, hour, OP).transform(
        keyed_only, [HOUR]
    )
    layout = Layout(count_by_hour(hourly_events.rows).schema, [HOUR])
    totals = KeyedTable.open_or_create(events.spark, path, layout)

    def process_batch(batch: Batch) -> None:
        totals.merge(_add_stored_totals(count_by_hour(batch.rows), totals), batch.token)

    hourly_events.for_each_batch(process_batch, once_per_position=True)
    return totals


def maintain_totals(
    changes: Stream,
    table: KeyedTable,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    path: str,
) -> KeyedTable:
    """Replicate `changes` to `table`, and maintain a `row_count` and sums of `measures` per group.

    Only a batch's net changes are aggregated: the before image is subtracted and the after image
    added. Measures are integers, with null treated as 0. Empty groups are deleted.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sign = F.col("_sign")
        sums = [
            F.coalesce(F.sum(sign * v), F.lit(0)).alias(name)
            for name, v in measures.items()
        ]
        return df.groupBy(*group_cols).agg(F.sum(sign).alias(ROW_COUNT), *sums)

    totals = KeyedTable(changes.spark, path)
    if not totals.exists():
        initial_df = aggregate_totals(table.read().withColumn("_sign", F.lit(1)))
        totals = KeyedTable.create(
            changes.spark, path, Layout(initial_df.schema, group_cols), initial_df
        )

    def process_batch(batch: Batch) -> None:
        images_df = batch.rows.selectExpr(
            f"stack(2, -1, {BEFORE}, 1, {AFTER}) AS (_sign, image)"
        )
        increments_df = aggregate_totals(
            images_df.filter("image IS NOT NULL").select("_sign", "image.*")
        )
        updated_df = _add_stored_totals(increments_df, totals)
        totals.merge(updated_df.withColumn(REMOVE, F.col(ROW_COUNT) == 0), batch.token)

    for_each_net_change(changes, table, process_batch)
    return totals


def track_heavy_hitters(
    events: Stream, key: str, path: str, share: float, error: float
) -> KeyedTable:
    """Maintain a table at `path` of the keys that account for at least `share` of the rows so far.

    The state is one frequent-items sketch, whose size depends only on `error`. As fractions of all
    rows, estimates are accurate to within `error`, and no key below `share - error` is reported.
    """
    # The sketch's relative error is at most 3.5 / its map size, and its load factor is 0.75. Half
    # of `error` is allowed on each side of the threshold.
    max_items_tracked = math.ceil(0.75 * 3.5 / (error / 2))
    threshold = share - error / 2
    top_k = F.expr(
        f"approx_top_k({key}, {math.ceil(1 / (share - error))}, {max_items_tracked}) AS top"
    )
    row_count = F.expr("count(*) AS n")
    summary = events.transform(lambda df: keyed_only(df, [key]).agg(top_k, row_count))

    def select_heavy_hitters(summary_df: DataFrame) -> DataFrame:
        items_df = summary_df.selectExpr("n", "inline(top)").filter(
            f"count >= {threshold} * n"
        )
        return items_df.selectExpr(f"item AS {key}", "count AS estimated_rows")

    layout = Layout(select_heavy_hitters(summary.rows).schema, [key])
    report = KeyedTable.open_or_create(events.spark, path, layout)
    summary.for_each_batch(
        lambda batch: report.reset(layout, select_heavy_hitters(batch.rows)),
        mode="complete",
    )
    return report


def _add_stored_totals(increments_df: DataFrame, totals: KeyedTable) -> DataFrame:
    """Return the updated totals for the groups in `increments_df`."""
    keys = list(totals.layout().keys)
    stored_df = totals.read().select(*keys, F.struct("*").alias("stored"))
    sums = [
        f"{c} + coalesce(stored.{c}, 0) AS {c}"
        for c in increments_df.columns
        if c not in keys
    ]
    return increments_df.join(stored_df, keys, "left").selectExpr(*keys, *sums)
