"""Audit the producer guarantees that message ordering and log compaction rely on.

Duplicate deliveries are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.rows import is_deleted
from rowrelay.model import (
    ARRIVAL_TS,
    MESSAGE_KEY,
    OFFSET,
    PARTITION,
    POSITION_COLUMNS,
    SOURCE_MS,
    VALUE,
    VARIABLE_DECIMAL,
    MessageFormat,
)
from rowrelay.operators.changes import count_messages, each_position_once, keyed_only
from rowrelay.operators.keys import with_key
from rowrelay.operators.parsing import parse_events


def find_multi_partition_keys(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys whose changes span multiple partitions and so cannot be ordered by offset.

    `home_partition` is the partition with the most `changes` for the key (the lowest on a tie), and
    `strays` counts the changes in other partitions. `newest_is_stray` is true if one of those has a
    later source timestamp than every change in `home_partition`.
    """
    partition_priority = f"struct(messages, -bigint({PARTITION}))"
    return (
        count_messages(
            keyed_only(events, keys), [*keys, PARTITION], newest_ms=(F.max, SOURCE_MS)
        )
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_partitions"),
            F.expr(f"max_by({PARTITION}, {partition_priority}) AS home_partition"),
            F.expr("sum(messages) AS changes"),
            F.expr("sum(messages) - max(messages) AS strays"),
            F.expr(
                f"NOT max(newest_ms) <=> max_by(newest_ms, {partition_priority}) AS newest_is_stray"
            ),
        )
        .filter("n_partitions > 1")
    )


def find_mismatched_keys(events: DataFrame, encoded_field: str, key: str) -> DataFrame:
    """Find keyed events whose message key does not match the row key, which breaks compaction.

    A message key is a JSON object containing `encoded_field`. The `problem` column is "missing",
    "unreadable" or "different", and `message_key` holds the decoded key.
    """
    raw_keys = keyed_only(events, [key]).selectExpr(
        *POSITION_COLUMNS, key, f"{MESSAGE_KEY} AS {VALUE}"
    )
    parsed = parse_events(
        raw_keys, StructType().add(encoded_field, VARIABLE_DECIMAL), MessageFormat.BARE
    )
    problem = f"""CASE WHEN {VALUE} IS NULL THEN 'missing'
        WHEN message_key IS NULL THEN 'unreadable' ELSE 'different' END AS problem"""
    mismatched = with_key(parsed, encoded_field, "message_key").filter(
        f"NOT message_key <=> {key}"
    )
    return each_position_once(
        mismatched.selectExpr(*POSITION_COLUMNS, key, "message_key", problem)
    )


def find_retained_deletes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find delete events that log compaction retains indefinitely, along with their payloads.

    `reason` is "no_tombstone" if the delete is the latest message for its message key in its
    partition, or "no_message_key" if it has no message key and so can never be superseded.
    """
    delete_offset = F.when(is_deleted(), F.col(OFFSET))
    is_unkeyed = F.col(MESSAGE_KEY).isNull()
    reason = F.when(is_unkeyed, "no_message_key").otherwise("no_tombstone")
    return (
        events.groupBy(
            PARTITION, MESSAGE_KEY, F.when(is_unkeyed, F.col(OFFSET)).alias("alone")
        )
        .agg(
            F.max(OFFSET).alias(OFFSET),
            F.max(delete_offset).alias("last_delete"),
            *(F.max_by(name, OFFSET).alias(name) for name in (*keys, ARRIVAL_TS)),
        )
        .filter(f"last_delete = {OFFSET}")
        .select(*POSITION_COLUMNS, *keys, ARRIVAL_TS, reason.alias("reason"))
    )
