"""Rewrite stored topics and change archives. Redelivered messages are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.binary import twos_complement
from rowrelay.functions.clock import utc_time
from rowrelay.functions.rows import is_deleted, quoted
from rowrelay.model import (
    ARRIVAL_TS,
    DELETED,
    MESSAGE_KEY,
    OFFSET,
    OP,
    PARTITION,
    POSITION_COLUMNS,
    READ,
    SOURCE_MS,
    SOURCE_TABLE,
    VALUE,
)
from rowrelay.operators.changes import (
    count_messages,
    each_position_once,
    keyed_only,
    latest_per_key,
)
from rowrelay.operators.skew import HotKeys
from rowrelay.scratch import Scratch


def compact_messages(messages: DataFrame) -> DataFrame:
    """Keep the latest message per partition and message key, unless it is a tombstone.

    Messages with a null key are all kept. `superseded` counts the messages that each one replaces.
    """
    # Group null-key messages by offset so that they do not collapse into one huge group.
    group_key = f"coalesce(concat(X'01', {MESSAGE_KEY}), concat(X'00', binary(string({OFFSET}))))"
    messages = messages.drop("superseded")
    grouped = messages.withColumn("_group", F.expr(group_key))
    group_cols = ["_group", PARTITION]
    return (
        latest_per_key(grouped, group_cols, [OFFSET])
        .filter(f"{VALUE} IS NOT NULL OR {MESSAGE_KEY} IS NULL")
        .join(count_messages(grouped, group_cols), group_cols)
        .selectExpr(*messages.columns, "messages - 1 AS superseded")
    )


def erase_deleted(
    changes: DataFrame, keys: Sequence[str], pii_cols: Sequence[str]
) -> DataFrame:
    """Null out `pii_cols` across the full history of each key whose latest change is a delete.

    Affected rows are flagged as `erased`. Rows with a null key and all other values are unchanged.
    """
    changes = changes.drop("erased")
    deleted = latest_per_key(keyed_only(changes, keys), keys).filter(is_deleted())
    # Materialize the keys so that Spark knows their size and can broadcast them if small enough.
    erased_keys = Scratch(changes.sparkSession).keep(
        deleted.selectExpr(*keys, "true AS erased")
    )
    redacted_cols = {
        name: F.expr(f"if(erased, NULL, {quoted(name)})") for name in pii_cols
    }
    return (
        HotKeys.of(changes, keys)
        .join(each_position_once(changes), erased_keys, keys, "left")
        .withColumns(redacted_cols)
        .select(*changes.columns, F.expr("erased IS NOT NULL AS erased"))
    )


def find_archive_only_changes(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Find archived changes whose positions are missing from the topic's `messages`.

    An archive usually ends near the start of the topic, so only overlapping offsets are joined.
    """
    topic_start = messages.agg(F.min(OFFSET)).first()[0]
    archive_end = archive.agg(F.max(OFFSET)).first()[0]
    if topic_start is None or archive_end is None or archive_end < topic_start:
        return archive
    topic_positions = (
        messages.filter(f"{OFFSET} <= {archive_end}")
        .select(*POSITION_COLUMNS)
        .distinct()
    )
    overlap = each_position_once(archive.filter(f"{OFFSET} >= {topic_start}"))
    older = archive.filter(f"{OFFSET} < {topic_start}")
    return older.unionByName(
        overlap.join(topic_positions, list(POSITION_COLUMNS), "left_anti")
    )


def build_snapshot_messages(
    rows: DataFrame, key: str, table: str, source_ms: int, partitions: int
) -> DataFrame:
    """Encode a table with a unique bigint `key` as wrapped snapshot messages for a new topic."""
    key_bytes = twos_complement(F.col(key)).alias("value")
    encoded_key = F.struct(F.lit(0).alias("scale"), key_bytes).alias(key)
    metadata = {OP: READ, SOURCE_TABLE: table, SOURCE_MS: source_ms, DELETED: "false"}
    payload = F.struct(
        *(encoded_key if name == key else quoted(name) for name in rows.columns),
        *(F.lit(value).alias(name) for name, value in metadata.items()),
    )
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return rows.select(
        F.monotonically_increasing_id().alias(OFFSET),
        F.pmod(F.hash(key), F.lit(partitions)).alias(PARTITION),
        utc_time(F.timestamp_millis(F.lit(source_ms))).alias(ARRIVAL_TS),
        F.to_json(F.struct(encoded_key)).cast("binary").alias(MESSAGE_KEY),
        value.cast("binary").alias(VALUE),
    )
