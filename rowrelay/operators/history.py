"""Derive historical views of a table from its change log. Changes with a null key are excluded."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowrelay.functions.clock import midnight_ms
from rowrelay.functions.rows import is_deleted, quoted, row_state
from rowrelay.model import ARRIVAL_TS, CREATE, OP, POSITION_COLUMNS, SOURCE_MS, UPDATE
from rowrelay.operators.changes import keyed_only, latest_per_key
from rowrelay.operators.ordered import (
    TIE_BREAK,
    Timelines,
    after,
    before,
    with_tie_break,
)
from rowrelay.operators.parsing import AFTER, BEFORE
from rowrelay.scratch import Scratch

SOURCE_ORDER = (SOURCE_MS, *POSITION_COLUMNS)


def build_version_history(
    changes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each key, numbered from 1.

    No-op changes extend a version, and a delete closes one without opening another.
    Validity intervals are in source time; `valid_to_ms` is null for the current version.
    """
    scratch = Scratch(changes.sparkSession)
    state = row_state(value_cols).alias("state")
    timestamped = keyed_only(changes, [*keys, SOURCE_MS]).select(
        *keys, *SOURCE_ORDER, state
    )
    # A duplicate delivery is just another no-op change, so no deduplication is needed.
    states, row_count = scratch.keep_counted(with_tie_break(timestamped))
    timelines = Timelines.of(
        states, row_count, keys, [*SOURCE_ORDER, TIE_BREAK], scratch
    )
    transitions = (
        timelines.with_running(states, earlier=before("nearest", "state"))
        .filter("NOT state <=> earlier")
        .drop("earlier")
    )
    intervals = timelines.with_running(
        scratch.keep(transitions) if timelines.sliced else transitions,
        earlier_versions=before("sum", F.expr("bigint(NOT state.deleted)")),
        valid_to_ms=after("nearest", SOURCE_MS),
    )
    return intervals.filter("NOT state.deleted").select(
        *keys,
        F.expr("coalesce(earlier_versions, 0) + 1 AS version_no"),
        "state.row.*",
        F.expr(f"{SOURCE_MS} AS valid_from_ms"),
        "valid_to_ms",
    )


def get_rows_as_of(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    days: Sequence[date],
) -> DataFrame:
    """Return the live rows as of 00:00 UTC on each of `days` (column `as_of`), by source time.

    The log is scanned once. Changes are bucketed between consecutive cutoffs, and a key's latest
    change in each bucket is forward-filled until the next bucket in which that key changes.
    """
    days = sorted(set(days))
    cutoffs = [midnight_ms(day) for day in days]
    bucket = " + ".join(f"int({SOURCE_MS} >= {cutoff})" for cutoff in cutoffs)
    in_range = keyed_only(changes, keys).filter(f"{SOURCE_MS} < {cutoffs[-1]}")
    next_bucket = F.lead("gap", default=len(days)).over(
        Window.partitionBy(*keys).orderBy("gap")
    )
    valid_days = F.slice(F.lit(days), F.expr("gap + 1"), F.expr("next_gap - gap"))
    return (
        latest_per_key(
            in_range.withColumn("gap", F.expr(bucket)), [*keys, "gap"], SOURCE_ORDER
        )
        .withColumn("next_gap", next_bucket)
        .filter(~is_deleted())
        .select(F.explode(valid_days).alias("as_of"), *keys, *value_cols)
    )


def compute_rollback_diff(
    changes: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    from_ms: int,
    to_ms: int,
) -> DataFrame:
    """Compute the diff that rolls back the changes in [`from_ms`, `to_ms`), by source time.

    For each key whose latest change is in that interval, `before` is its current row and `after` is
    its row prior to the interval; an image is null if there is no live row. Keys that changed after
    the interval, or had no net change within it, are excluded.

    A key first seen in the interval is treated as previously absent only if its first change is a
    create. Otherwise its prior state is unknown, so it is not `restorable` and is left unchanged.
    """
    image = F.when(~is_deleted(), F.struct(*value_cols))
    sort_key = F.struct(*SOURCE_ORDER)
    is_restorable = (F.min(SOURCE_MS) < from_ms) | F.min_by(OP, sort_key).eqNullSafe(
        CREATE
    )
    return (
        keyed_only(changes, [*keys, SOURCE_MS])
        .groupBy(*keys)
        .agg(
            F.max_by(image, sort_key).alias(BEFORE),
            F.max_by(image, F.when(F.col(SOURCE_MS) < from_ms, sort_key)).alias(AFTER),
            F.max(SOURCE_MS).alias("newest_ms"),
            is_restorable.alias("restorable"),
        )
        .filter(f"newest_ms >= {from_ms} AND newest_ms < {to_ms}")
        .filter(f"NOT restorable OR NOT {BEFORE} <=> {AFTER}")
        .withColumn(AFTER, F.expr(f"if(restorable, {AFTER}, {BEFORE})"))
        .drop("newest_ms")
    )


def compute_daily_growth(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count new keys and end-of-day stored and live rows for every day the log spans."""
    end_of_day = (
        keyed_only(changes, keys)
        .groupBy(*keys, F.to_date(ARRIVAL_TS).alias("arrival_day"))
        .agg(
            F.max_by((~is_deleted()).cast("int"), F.struct(*POSITION_COLUMNS)).alias(
                "live"
            )
        )
    )
    was_live = F.lag("live").over(Window.partitionBy(*keys).orderBy("arrival_day"))
    daily_deltas = (
        end_of_day.withColumn("was_live", was_live)
        .groupBy("arrival_day")
        .agg(
            F.expr("count_if(was_live IS NULL) AS new_keys"),
            F.expr("sum(live - coalesce(was_live, 0)) AS net_live"),
        )
    )
    # There is now at most one row per day, so an unpartitioned window is cheap.
    day_window = Window.orderBy("arrival_day")
    next_active_day = F.lead("arrival_day").over(day_window)
    return (
        daily_deltas.withColumns(
            {
                "stored_rows": F.sum("new_keys").over(day_window),
                "live_rows": F.sum("net_live").over(day_window),
                "until": F.coalesce(F.date_sub(next_active_day, 1), "arrival_day"),
            }
        )
        .withColumn("day", F.explode(F.sequence("arrival_day", "until")))
        .selectExpr(
            "day AS arrival_day",
            "if(day = arrival_day, new_keys, 0) AS new_keys",
            "stored_rows",
            "live_rows",
        )
    )


def extract_field_changes(envelopes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return a row (field_name, old_value, new_value) for each of `fields` an update changed."""
    field_structs = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.expr(f"CAST({BEFORE}.{quoted(name)} AS STRING) AS old_value"),
            F.expr(f"CAST({AFTER}.{quoted(name)} AS STRING) AS new_value"),
        )
        for name in fields
    ]
    return (
        envelopes.filter(
            f"{OP} = '{UPDATE}' AND {BEFORE} IS NOT NULL AND {AFTER} IS NOT NULL"
        )
        .select("*", F.inline(F.array(*field_structs)))
        .filter("NOT old_value <=> new_value")
    )
