"""Match rows within a time tolerance without a pairwise range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.clock import epoch_us, period_number
from rowrelay.model import ARRIVAL_TS, OFFSET, POSITION_COLUMNS
from rowrelay.operators.ordered import after, before, with_running
from rowrelay.scratch import Scratch


def count_matches_within_tolerance(
    rows: DataFrame,
    is_probe: Column,
    join_keys: Sequence[str],
    tolerance_ms: int,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Count non-probe rows that share a probe's `join_keys` and arrived within `tolerance_ms`.

    Positions must be unique on each side. Returns each probe's position and `join_keys`, with
    `n_matches` and the minimum matching offset as `least_offset`.

    A join would be quadratic for a change repeated many times on both sides. Instead, time is split
    into blocks the length of a probe's full window. Each window then spans a suffix of one block
    and a prefix of the next, and both parts are computed with running aggregates.
    """
    tolerance_us = 1000 * tolerance_ms
    # side is -1 at the start of a probe's window, 1 at its end, and 0 for a candidate row.
    side = F.explode(F.when(is_probe, F.lit([-1, 1])).otherwise(F.lit([0]))).alias(
        "side"
    )
    timeline = (
        rows.select(
            *POSITION_COLUMNS,
            *join_keys,
            epoch_us(F.col(ARRIVAL_TS)).alias("at_us"),
            side,
        )
        .withColumn("at_us", F.expr(f"at_us + side * {tolerance_us}L"))
        .withColumn("block", period_number(F.col("at_us"), 2 * tolerance_us))
    )
    is_candidate = F.expr("bigint(side = 0)")
    offset = F.expr(f"if(side = 0, {OFFSET}, NULL)")
    partial_aggs = with_running(
        timeline,
        [*join_keys, "block"],
        ["at_us", "side", *POSITION_COLUMNS],
        scratch,
        count_before=before("sum", is_candidate),
        count_after=after("sum", is_candidate),
        least_before=before("min", offset),
        least_after=after("min", offset),
    )
    return (
        partial_aggs.filter("side != 0")
        .groupBy(*POSITION_COLUMNS, *join_keys)
        .agg(
            F.expr(
                "coalesce(sum(if(side < 0, count_after, count_before)), 0) AS n_matches"
            ),
            F.expr("min(if(side < 0, least_after, least_before)) AS least_offset"),
        )
    )
