"""Helpers for starting offsets, which map each partition to the next offset to read."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.files import Location
from rowrelay.model import OFFSET, PARTITION

Offsets = Mapping[int, int]


def highest_offsets(messages: DataFrame) -> DataFrame:
    """Return the maximum offset for each partition."""
    return messages.groupBy(PARTITION).agg(F.max(OFFSET).alias(OFFSET))


def get_next_offsets(messages: DataFrame) -> Offsets:
    """Return the offsets to resume from after consuming all of `messages`."""
    return {
        partition: offset + 1
        for partition, offset in highest_offsets(messages).collect()
    }


def consumer_offsets(offsets_df: DataFrame, consumer: str) -> Offsets:
    """Return the offsets saved for `consumer` in a (consumer, msg_partition, next_offset) table."""
    consumer_df = offsets_df.filter(F.col("consumer") == consumer).select(
        PARTITION, "next_offset"
    )
    return {partition: offset for partition, offset in consumer_df.collect()}


def at_or_after(offsets: Offsets) -> Column:
    """Build a filter for messages at or after `offsets`. Unlisted partitions are read in full."""
    if not offsets:
        return F.lit(True)
    partition_ids = ", ".join(f"{partition:d}" for partition in offsets)
    map_entries = ", ".join(
        f"{partition:d}, {offset:d}" for partition, offset in offsets.items()
    )
    # The minimum-offset comparison is redundant, but it can be pushed down for data skipping.
    return F.expr(
        f"{PARTITION} NOT IN ({partition_ids}) OR ({OFFSET} >= {min(offsets.values())}"
        f" AND {OFFSET} >= map({map_entries})[{PARTITION}])"
    )


def save_offsets(file: Location, offsets: Offsets) -> None:
    file.write_json(dict(offsets))


def load_offsets(file: Location) -> Offsets:
    return {int(partition): offset for partition, offset in file.read_json().items()}
