"""Compare a feed with another feed or a stored table, without modifying either."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowrelay.functions.clock import day_partition
from rowrelay.model import ARRIVAL_TS, DELETED, OP, POSITION_COLUMNS, SOURCE_MS, TOPIC
from rowrelay.operators.changes import each_position_once, keyed_only
from rowrelay.operators.matching import count_matches_within_tolerance
from rowrelay.operators.reconcile import preview_merge_actions
from rowrelay.operators.skew import HotKeys, salted_join
from rowrelay.sinks.append_log import AppendLog
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout
from rowrelay.sources.feeds import RedeliveryScope
from rowrelay.streaming.stream import Batch, Stream, cached


def match_feeds(
    events: Stream,
    checked_topic: str,
    keys: Sequence[str],
    tolerance_ms: int,
    path: str,
) -> KeyedTable:
    """For each event in `checked_topic`, maintain a count of matching events in the other topic.

    Events match if they have the same non-null key, source time and operation, and arrived within
    `tolerance_ms` of each other. Either side may be delivered first, with any delay: events are
    logged under `path`, partitioned by source day. Each batch reads only the partitions for its
    own days and recomputes matches only for the changes it contains.
    """
    join_keys = [*keys, SOURCE_MS, OP]
    day = day_partition(F.col(SOURCE_MS)).alias("source_day")
    keyed_events = events.transform(keyed_only, join_keys).select(
        TOPIC, *POSITION_COLUMNS, ARRIVAL_TS, *join_keys, day
    )
    event_log = AppendLog(
        events.spark, f"{path}/seen", keyed_events.rows.schema, ["source_day"]
    )
    schema = keyed_events.rows.select(*POSITION_COLUMNS, *keys).schema
    schema = schema.add("n_matches", LongType()).add("least_offset", LongType())
    matches = KeyedTable.open_or_create(
        events.spark, f"{path}/matches", Layout(schema, POSITION_COLUMNS)
    )
    is_checked = F.col(TOPIC) == checked_topic

    def process_batch(batch: Batch) -> None:
        event_log.append(
            each_position_once(batch.rows),
            batch.token,
            days=F.collect_set("source_day"),
        )
        logged_df = event_log.read_partitions(event_log.last_notes()["days"])
        batch_keys_df = event_log.last_batch().select(*join_keys).distinct()
        checked_keys_df = (
            logged_df.filter(is_checked)
            .select(*join_keys)
            .distinct()
            .join(batch_keys_df, join_keys, "left_semi")
        )
        affected_df = salted_join(
            logged_df, checked_keys_df, join_keys, "left_semi", event_log.row_count()
        )
        if events.feed.repeats is RedeliveryScope.ANY_BATCH:
            affected_df = each_position_once(affected_df)
        counts_df = count_matches_within_tolerance(
            affected_df, is_checked, join_keys, tolerance_ms, batch.scratch
        )
        matches.merge(counts_df, batch.token)

    keyed_events.for_each_batch(process_batch)
    return matches


def dry_run(
    events: Stream,
    replica_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    path: str,
) -> AppendLog:
    """Log at `path` the merge action for each keyed event, without modifying `replica_df`."""
    keyed_events = events.transform(keyed_only, keys).select(
        *POSITION_COLUMNS, *keys, *value_cols, DELETED
    )
    log = AppendLog(
        events.spark,
        path,
        preview_merge_actions(keyed_events.rows, replica_df, keys, value_cols).schema,
    )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as df:
            hot_keys = HotKeys.of(df, keys, df.count())
            # Spark broadcasts a small batch in this semi join, so a large replica is not shuffled.
            affected_df = replica_df.join(
                df.select(*keys).distinct(), list(keys), "left_semi"
            )
            log.append(
                preview_merge_actions(df, affected_df, keys, value_cols, hot_keys),
                batch.token,
            )

    keyed_events.for_each_batch(process_batch)
    return log
