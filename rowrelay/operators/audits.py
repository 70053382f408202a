"""Audit a change log for lost, replayed, out-of-order and colliding changes.

Duplicate deliveries count once, and changes with a null key are excluded unless stated otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.binary import decode_signed_integer
from rowrelay.functions.rows import (
    differing_fields,
    is_deleted,
    passes_flag_filter,
    passes_operation_filter,
)
from rowrelay.model import (
    CREATE,
    DELETE,
    DELETED,
    OFFSET,
    OP,
    PARTITION,
    POSITION_COLUMNS,
    READ,
    SOURCE_MS,
    UPDATE,
)
from rowrelay.operators.changes import count_messages, each_position_once, keyed_only
from rowrelay.operators.ordered import (
    TIE_BREAK,
    after,
    before,
    with_running,
    with_tie_break,
)
from rowrelay.operators.parsing import AFTER, BEFORE
from rowrelay.operators.skew import salted_join
from rowrelay.scratch import Scratch


def find_lifecycle_violations(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find operations that are invalid after the key's previous one. Snapshot reads always pass."""
    known_ops = keyed_only(changes, keys).filter(
        F.col(OP).isin(CREATE, UPDATE, READ, DELETE)
    )
    operations = each_position_once(known_ops.select(*POSITION_COLUMNS, *keys, OP))
    requires_row = f"{OP} IN ('{UPDATE}', '{DELETE}')"
    violation = f"""CASE
        WHEN {OP} = '{CREATE}' AND previous_op != '{DELETE}' THEN 'create_on_live'
        WHEN {requires_row} AND previous_op = '{DELETE}' THEN 'change_after_delete'
        WHEN {requires_row} AND previous_op IS NULL THEN 'change_before_create' END"""
    return (
        with_running(
            operations, keys, POSITION_COLUMNS, previous_op=before("nearest", OP)
        )
        .withColumn("violation", F.expr(violation))
        .filter("violation IS NOT NULL")
    )


def find_out_of_order_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find changes that arrived after a newer change to the same key, with the lag in `behind_ms`.

    `is_last` flags those that arrived last for their key, which an arrival-ordered replica retains.
    """
    times = each_position_once(
        keyed_only(changes, keys).select(*POSITION_COLUMNS, *keys, SOURCE_MS)
    )
    running_aggs = {
        "newest_ms": before("max", SOURCE_MS),
        "next_offset": after("nearest", OFFSET),
    }
    return (
        with_running(times, keys, POSITION_COLUMNS, **running_aggs)
        .filter(f"{SOURCE_MS} < newest_ms")
        .select(
            *POSITION_COLUMNS,
            *keys,
            F.expr(f"try_subtract(newest_ms, {SOURCE_MS}) AS behind_ms"),
            F.expr("next_offset IS NULL AS is_last"),
        )
    )


def find_before_image_mismatches(
    envelopes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find updates whose before image differs from the previous after image for the same key.

    The images are structs with the fields `keys` and `value_cols`.
    """
    # Explode both images into one timeline per key, ordering each before image ahead of its after.
    explode_images = f"""inline(array(
        struct(false AS is_after, if({OP} = '{UPDATE}', {BEFORE}, NULL) AS image),
        struct(true AS is_after, {AFTER} AS image)))"""
    images = envelopes.selectExpr(*POSITION_COLUMNS, explode_images).select(
        *POSITION_COLUMNS,
        "is_after",
        *(f"image.{name}" for name in (*keys, *value_cols)),
    )
    after_image = F.when(F.col("is_after"), F.struct(*POSITION_COLUMNS, *value_cols))
    timeline = with_running(
        with_tie_break(keyed_only(images, keys)),
        keys,
        [*POSITION_COLUMNS, "is_after", TIE_BREAK],
        previous=before("nearest", after_image),
    )
    diff_count = F.size(
        differing_fields(F.struct(*value_cols), F.col("previous"), value_cols)
    )
    return (
        timeline.filter("NOT is_after AND previous IS NOT NULL")
        .select(
            *POSITION_COLUMNS,
            *keys,
            F.expr(f"previous.{OFFSET} AS previous_offset"),
            F.expr(f"previous.{PARTITION} AS previous_partition"),
            diff_count.alias("differing_fields"),
        )
        .filter("differing_fields > 0")
        .transform(each_position_once)
    )


def find_key_collisions(changes: DataFrame, encoded_key: str, key: str) -> DataFrame:
    """Find distinct source ids, as (signed_value, id_scale), that decode to the same `key`.

    Key decoding ignores sign and scale, so such ids overwrite each other in a replica.
    """
    source_ids = keyed_only(changes, [key]).filter(f"{encoded_key}.scale IS NOT NULL")
    source_ids = source_ids.select(
        *POSITION_COLUMNS,
        key,
        decode_signed_integer(F.col(f"{encoded_key}.value"))
        .cast("bigint")
        .alias("signed_value"),
        F.col(f"{encoded_key}.scale").alias("id_scale"),
    )
    id_counts, row_count = Scratch(changes.sparkSession).keep_counted(
        count_messages(
            source_ids, [key, "signed_value", "id_scale"], last_offset=(F.max, OFFSET)
        )
    )
    colliding_keys = id_counts.groupBy(key).count().filter("count > 1")
    collisions = salted_join(id_counts, colliding_keys, [key], "left_semi", row_count)
    return collisions.withColumnRenamed("messages", "changes")


def undeleted_rows(
    changes: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Find deleted keys that remain live in a replica that skips delete-flagged events.

    Returns the stale `value_cols`, their offset, and the delete's offset and source time.
    """
    position = F.struct(*POSITION_COLUMNS)
    replica_row = F.struct(*value_cols, F.col(OFFSET).alias("kept_offset"))
    event_metadata = F.struct(is_deleted().alias("deleted"), OFFSET, SOURCE_MS)
    return (
        keyed_only(changes, keys)
        .groupBy(*keys)
        .agg(
            F.max_by(replica_row, F.when(passes_flag_filter(), position)).alias("kept"),
            F.max_by(event_metadata, position).alias("last"),
        )
        .filter("kept IS NOT NULL AND last.deleted")
        .selectExpr(
            *keys,
            "kept.*",
            f"last.{OFFSET} AS delete_offset",
            f"last.{SOURCE_MS} AS deleted_ms",
        )
    )


def delete_filter_verdicts(events: DataFrame) -> DataFrame:
    """Count each (operation, delete flag) pair, null keys included, and the filters it passes."""
    return count_messages(events, [OP, DELETED]).withColumns(
        {
            "kept_by_operation": passes_operation_filter(),
            "kept_by_flag": passes_flag_filter(),
        }
    )
