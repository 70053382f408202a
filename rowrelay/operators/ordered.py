"""Skew-tolerant running aggregates over each key's preceding or following rows.

A window partitioned by key sorts all of that key's rows in a single task. To avoid this, hot keys
are range-partitioned into slices at boundaries sampled from the ordering columns. Windows run
within each slice and are combined with the other slices' aggregates, taken from a summary with one
row per slice. Sampling affects only how the work is distributed; results are always exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowrelay.operators import skew
from rowrelay.scratch import Scratch

# Range boundaries are broadcast, so their number is capped. Larger inputs get larger slices.
MAX_RANGE_BOUNDARIES = 65_536

TIE_BREAK = "_tie_break"

_KEY = "_key"
_HASH = "_hash"
_SLICE = "_slice"
_CUTS = "_cuts"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the non-null `value`s in the rows preceding or following the current row."""

    fold: str
    value: Column
    ahead: bool

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Reverse the sort to look ahead: Spark recomputes an unbounded following frame per row.
        direction = F.desc if self.ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        is_nearest = self.fold == "nearest"
        aggregate = (
            F.last(value, ignorenulls=True)
            if is_nearest
            else F.call_function(self.fold, value)
        )
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def of_slice(self, order: Sequence[str]) -> Column:
        if self.fold != "nearest":
            return F.call_function(self.fold, self.value)
        agg_func = F.min_by if self.ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def combine(self, in_slice: Column, other_slices: Column) -> Column:
        if self.fold == "sum":
            return F.coalesce(in_slice + other_slices, in_slice, other_slices)
        return {"nearest": F.coalesce, "max": F.greatest, "min": F.least}[self.fold](
            in_slice, other_slices
        )


def before(fold: str, value: Column | str) -> RunningAggregate:
    """Take the "nearest", "min", "max" or "sum" of `value` over a key's preceding rows, or null."""
    return RunningAggregate(
        fold, F.col(value) if isinstance(value, str) else value, ahead=False
    )


def after(fold: str, value: Column | str) -> RunningAggregate:
    """Take the "nearest", "min", "max" or "sum" of `value` over a key's following rows, or null."""
    return RunningAggregate(
        fold, F.col(value) if isinstance(value, str) else value, ahead=True
    )


def with_tie_break(rows: DataFrame) -> DataFrame:
    """Add a unique `TIE_BREAK` column as a final sort key. Materialize the result before use.

    This lets duplicates be split across slices like any other rows, avoiding a deduplication
    shuffle where they are harmless.
    """
    return rows.withColumn(TIE_BREAK, F.monotonically_increasing_id())


@dataclass(frozen=True)
class Timelines:
    """Range boundaries for hot keys. The `order` columns must be numeric and unique per key."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        row_count: int,
        keys: Sequence[str],
        order: Sequence[str],
        scratch: Scratch,
    ) -> "Timelines":
        """Sample range boundaries from `rows`. They can be reused for tables with similar skew."""
        if not skew.may_have_hot_keys(row_count):
            return cls(keys, order)
        boundaries = (
            rows.select(F.xxhash64(*keys).alias(_HASH), *order)
            .sample(
                min(1 / skew.ROWS_PER_SAMPLE, MAX_RANGE_BOUNDARIES / 2 / row_count),
                seed=0,
            )
            .limit(MAX_RANGE_BOUNDARIES)
            .groupBy(_HASH)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias(_CUTS))
            .filter(f"size({_CUTS}) >= {skew.MIN_SAMPLES}")
        )
        return cls(
            keys, order, *scratch.keep_measured(boundaries, F.max(F.size(_CUTS)))
        )

    @property
    def sliced(self) -> bool:
        """Whether any key is sliced, in which case `with_running` reads its input twice."""
        return bool(self.most_cuts)

    def with_running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add the running aggregates in `columns`, computed in sort order within each key."""
        keys, order = self.keys, self.order
        if not self.sliced:
            return rows.withColumns(
                {
                    name: agg.over(agg.value, keys, order)
                    for name, agg in columns.items()
                }
            )

        # The key is a struct to make the join null-safe, and its hash keeps the sort fast.
        slice_key = [_HASH, _SLICE, _KEY]
        in_slice = {
            f"_near_{name}": agg.over(agg.value, slice_key, order)
            for name, agg in columns.items()
        }
        other_slices = (
            self._with_slice(rows, "inner")
            .groupBy(*slice_key)
            .agg(*(agg.of_slice(order).alias(name) for name, agg in columns.items()))
            .withColumns(
                {
                    name: agg.over(F.col(name), [_KEY], [_SLICE])
                    for name, agg in columns.items()
                }
            )
        )
        return (
            self._with_slice(rows, "left")
            .withColumns(in_slice)
            .join(other_slices, slice_key, "left")
            .select(
                *rows.columns,
                *(
                    agg.combine(F.col(f"_near_{name}"), F.col(name)).alias(name)
                    for name, agg in columns.items()
                ),
            )
        )

    def _with_slice(self, rows: DataFrame, how: str) -> DataFrame:
        """Add each row's slice index, the number of boundaries at or before it, by binary search.

        The search is unrolled into projections. A higher-order function would break whole-stage
        code generation, causing the boundary array to be copied for every row.
        """
        sort_key = F.struct(*self.order)
        slice_index = F.col(_SLICE)
        helper_columns = {
            _KEY: F.struct(*self.keys),
            _HASH: F.xxhash64(*self.keys),
            _SLICE: F.lit(0),
        }
        rows = rows.withColumns(helper_columns).join(F.broadcast(self.cuts), _HASH, how)
        for step in (1 << bit for bit in reversed(range(self.most_cuts.bit_length()))):
            reached_boundary = F.get(_CUTS, slice_index + (step - 1)) <= sort_key
            rows = rows.withColumn(
                _SLICE,
                F.when(reached_boundary, slice_index + step).otherwise(slice_index),
            )
        return rows.drop(_CUTS)


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scratch: Scratch | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Materialize `rows` to avoid expensive recomputation, then apply `Timelines.with_running`."""
    scratch = scratch or Scratch(rows.sparkSession)
    rows, row_count = scratch.keep_counted(rows)
    return Timelines.of(rows, row_count, keys, order, scratch).with_running(
        rows, **columns
    )
