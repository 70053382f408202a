"""Filter, deduplicate and project change events for writing to a keyed table."""

from collections.abc import Callable, Mapping, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.rows import (
    pushdown_barrier,
    has_key,
    is_deleted,
    passes_flag_filter,
    passes_operation_filter,
    quoted,
)
from rowrelay.model import (
    DELETE,
    IGNORE,
    OFFSET,
    OP,
    POSITION_COLUMNS,
    REMOVE,
    UPDATE,
    message_id_columns,
)
from rowrelay.operators.parsing import AFTER, BEFORE


class DeleteRule(StrEnum):
    """How a replica handles rows deleted at the source."""

    # Soft delete: apply every event and retain deleted rows with their delete flag.
    FLAG = "flag"
    # Hard delete: remove the row when the flag is "true".
    REMOVE = "remove"
    # Ignore events whose flag is "true" or null; a deleted row keeps its last live values.
    SKIP_FLAGGED = "skip_flagged"
    # Ignore events that are not creates, updates or snapshot reads, regardless of their flag.
    SKIP_BY_OPERATION = "skip_by_operation"


def apply_delete_rule(events: DataFrame, rule: DeleteRule) -> DataFrame:
    """Flag events for the target to delete or ignore. None are dropped, so they can be counted."""
    match DeleteRule(rule):
        case DeleteRule.REMOVE:
            return events.withColumn(REMOVE, is_deleted())
        case DeleteRule.SKIP_FLAGGED:
            return ignore_unless(events, passes_flag_filter())
        case DeleteRule.SKIP_BY_OPERATION:
            return ignore_unless(events, passes_operation_filter())
    return events


def ignore_unless(events: DataFrame, wanted: Column) -> DataFrame:
    """Flag events as ignored where `wanted` is false or null, preserving existing ignore flags."""
    is_ignored = ~wanted.eqNullSafe(True)
    if IGNORE in events.columns:
        is_ignored |= F.col(IGNORE)
    return events.withColumn(IGNORE, is_ignored)


def for_target(
    events: DataFrame, columns: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Select the target's columns, given by name or as {target name: event name}.

    The position columns and delete rule flags are passed through.
    """
    column_map = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    passthrough = [
        c
        for c in (*POSITION_COLUMNS, REMOVE, IGNORE)
        if c in events.columns and c not in column_map
    ]
    renamed = [
        f"{quoted(source)} AS {quoted(name)}" for name, source in column_map.items()
    ]
    return events.selectExpr(*renamed, *passthrough)


def target_schema(changes: DataFrame) -> StructType:
    """Return the schema of `changes` without the position columns and delete rule flags."""
    return changes.drop(*POSITION_COLUMNS, REMOVE, IGNORE).schema


def keyed_only(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return events.filter(has_key(keys))


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str] = POSITION_COLUMNS
) -> DataFrame:
    """Return the latest full row for each key, ordered by `order_by`. Nulls sort lowest.

    Spark applies a `row_number() = 1` filter before the shuffle as well as after it, so a hot key
    shuffles at most one row per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        changes.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def each_position_once(rows: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages in a batch. Select only the required columns first."""
    # Duplicates of a position are identical in every column. Grouping by all columns uses a hash
    # aggregate, whereas picking one row per position would require a sort.
    return rows.distinct()


def count_messages(
    rows: DataFrame,
    group_cols: Sequence[str],
    **aggs: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Return the exact count of distinct positions in each group, as column `messages`.

    Adjacent offsets are packed into 64-bit masks before the shuffle, so with few groups this
    shuffles far less data than deduplicating first. Each `name=(agg_fn, column)` adds an
    aggregate, which must be insensitive to duplicates, such as `F.min`.
    """
    partition_cols = [
        c for c in message_id_columns(rows.columns) if c not in (*group_cols, OFFSET)
    ]
    masks = rows.groupBy(
        *group_cols, *partition_cols, F.expr(f"shiftright({OFFSET}, 6) AS _word")
    ).agg(
        F.expr(f"bit_or(shiftleft(1L, int({OFFSET} & 63))) AS _mask"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()),
    )
    return masks.groupBy(*group_cols).agg(
        F.expr("sum(bit_count(_mask)) AS messages"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()),
    )


def envelopes_to_changes(
    envelopes: DataFrame, to_target_row: Callable[[Column], Column], keys: Sequence[str]
) -> DataFrame:
    """Convert parsed envelopes to upserts and deletes. `to_target_row` maps an image to a struct.

    A create, update or snapshot read upserts its after image and a delete removes its before key.
    An update that changes the key does both, producing two rows. Other messages are ignored.
    """
    images = envelopes.select(
        *POSITION_COLUMNS,
        OP,
        pushdown_barrier(
            F.struct(
                *(to_target_row(F.col(side)).alias(side) for side in (BEFORE, AFTER))
            )
        ).alias("images"),
    ).select(*POSITION_COLUMNS, OP, "images.*")
    has_keys = " AND ".join(
        f"{s}.{quoted(k)} IS NOT NULL" for s in (BEFORE, AFTER) for k in keys
    )
    key_changed = " OR ".join(f"{BEFORE}.{k} != {AFTER}.{k}" for k in map(quoted, keys))
    remove_flags = F.expr(
        f"if({OP} = '{UPDATE}' AND {has_keys} AND ({key_changed}),"
        f" array(true, false), array({OP} <=> '{DELETE}'))"
    )
    return (
        images.withColumn(REMOVE, F.explode(remove_flags))
        .withColumn("image", F.expr(f"if({REMOVE}, {BEFORE}, {AFTER})"))
        .transform(ignore_unless, F.col(REMOVE) | passes_operation_filter())
        .select("image.*", *POSITION_COLUMNS, REMOVE, IGNORE)
    )
