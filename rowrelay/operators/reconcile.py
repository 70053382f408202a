"""Compare a replica with its source, or with the changes about to be applied to it.

Text compares exactly, and null equals only null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.rows import differing_fields, is_deleted
from rowrelay.model import CREATE, DELETE, DELETED, OP, POSITION, SOURCE_MS, UPDATE
from rowrelay.operators.changes import keyed_only
from rowrelay.operators.parsing import AFTER, BEFORE
from rowrelay.operators.skew import HotKeys


def table_differences(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The keys on which two tables disagree, with the `before` and `after` struct of `values`.

    Each table has one row per key. An image is null on the side that lacks the key.
    """
    before = old.select(*keys, F.struct(*values).alias(BEFORE))
    after = new.select(*keys, F.struct(*values).alias(AFTER))
    return before.join(after, list(keys), "full").filter(f"NOT {BEFORE} <=> {AFTER}")


def as_findings(
    differences: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Differences from a replica to its source as missing, extra or different rows."""
    unequal = F.array_join(differing_fields(F.col(BEFORE), F.col(AFTER), values), ",")
    return differences.withColumn(
        "finding", _kind("missing", "different", "extra")
    ).select(
        *keys,
        "finding",
        F.when(F.expr("finding = 'different'"), unequal).alias("differing"),
    )


def as_change_events(
    differences: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Differences as the events that turn the old table into the new one."""
    return differences.select(
        *keys,
        *_shown(values),
        _kind(CREATE, UPDATE, DELETE).alias(OP),
        _kind("false", "false", "true").alias(DELETED),
    )


def as_change_feed(
    differences: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Differences with a `change_type` of insert, update or delete."""
    kind = _kind("insert", "update", "delete").alias("change_type")
    return differences.select(*keys, kind, *_shown(values))


def preview_effects(
    events: DataFrame,
    replica: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    hot: HotKeys = HotKeys(),
) -> DataFrame:
    """What each event, taken alone, would do to `replica`: insert, update, delete or none.

    `replica` flags its deleted rows; `stored_ms` is its source time. `hot` are the events' keys.
    """
    image = F.when(~is_deleted(), F.struct(*values))
    stored = replica.select(
        *keys, image.alias(BEFORE), F.col(SOURCE_MS).alias("stored_ms")
    )
    offered = keyed_only(events, keys).select(*POSITION, *keys, image.alias(AFTER))
    effect = F.when(F.expr(f"{BEFORE} <=> {AFTER}"), "none")
    return (
        hot.join(offered, stored, keys, "left")
        .withColumn("effect", effect.otherwise(_kind("insert", "update", "delete")))
        .select(*POSITION, *keys, "effect", "stored_ms")
    )


def _kind(appeared: str, changed: str, vanished: str) -> Column:
    return F.expr(f"""CASE WHEN {BEFORE} IS NULL THEN '{appeared}'
                 WHEN {AFTER} IS NULL THEN '{vanished}' ELSE '{changed}' END""")


def _shown(values: Sequence[str]) -> list[Column]:
    """The row as it is afterwards, or as it was if it is gone."""
    return [
        F.expr(f"coalesce({AFTER}, {BEFORE}).{name}").alias(name) for name in values
    ]
