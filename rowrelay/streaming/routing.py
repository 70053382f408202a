"""Route each message in a stream to its destination exactly once."""

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rowrelay.model import (
    ARRIVAL_TS,
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    SOURCE_MS,
    VALUE,
)
from rowrelay.operators.parsing import message_text
from rowrelay.operators.routes import UNROUTED, Route, get_route_rows, split_by_route
from rowrelay.operators.validation import REASON
from rowrelay.sinks.append_log import AppendLog
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout
from rowrelay.sources.feeds import RedeliveryScope
from rowrelay.streaming.replication import Replicator
from rowrelay.streaming.stream import Batch, Stream, cached

LATE, ON_TIME = "late", "on_time"


def land_as_text(messages: Stream, path: str) -> AppendLog:
    """Store every message as a JSON line, partitioned by `arrival_day`.

    The value is stored as text in `json_str`, whether or not it is JSON; line breaks are escaped.
    """
    lines = messages.transform(
        lambda df: df.select(
            *POSITION_COLUMNS,
            F.col(ARRIVAL_TS).cast("string"),
            F.make_valid_utf8(F.col(MESSAGE_KEY).cast("string")).alias(MESSAGE_KEY),
            message_text().alias("json_str"),
            F.to_date(ARRIVAL_TS).alias("arrival_day"),
        )
    )
    log = AppendLog(lines.spark, path, lines.rows.schema, ["arrival_day"], "json")
    lines.for_each_batch(
        lambda batch: log.append(batch.rows, batch.token), once_per_position=True
    )
    return log


def parse_landed_messages(landed_df: DataFrame) -> DataFrame:
    """Convert lines stored by `land_as_text` back into messages for replay."""
    return landed_df.select(
        *POSITION_COLUMNS,
        F.col(ARRIVAL_TS).cast("timestamp_ntz"),
        F.col(MESSAGE_KEY).cast("binary"),
        F.col("json_str").cast("binary").alias(VALUE),
    )


def route_by_table(
    messages: Stream, routes: Mapping[str, Route], path: str
) -> dict[str, AppendLog]:
    """Parse each message envelope and append it to its source table's log at `path/<route>`.

    Messages that match no route go to the `unrouted` log with their original bytes. Returns the
    logs by route name.
    """
    routed = messages.transform(split_by_route, routes)
    logs = {
        name: AppendLog(
            messages.spark, f"{path}/{name}", get_route_rows(routed.rows, name).schema
        )
        for name in (*routes, UNROUTED)
    }
    is_already_cached = messages.feed.repeats is RedeliveryScope.ANY_BATCH

    def process_batch(batch: Batch) -> None:
        with nullcontext(batch.rows) if is_already_cached else cached(batch.rows) as df:
            for name, log in logs.items():
                log.append(get_route_rows(df, name), batch.token)

    routed.for_each_batch(process_batch, once_per_position=True)
    return logs


def replicate_with_quarantine(
    validated_events: Stream, replicator: Replicator, path: str
) -> KeyedTable:
    """Quarantine the messages rejected by `validate_events`, and replicate the rest.

    The quarantine table at `path` keeps each message's original bytes and is keyed by position, so
    redeliveries and replays do not create duplicates.
    """
    quarantine_schema = StructType([*MESSAGE_SCHEMA]).add(REASON, StringType())
    quarantine = KeyedTable.open_or_create(
        validated_events.spark, path, Layout(quarantine_schema, POSITION_COLUMNS)
    )
    raw_cols = [ARRIVAL_TS, MESSAGE_KEY, VALUE]
    raw_if_rejected = {
        name: F.expr(f"if({REASON} IS NULL, NULL, {name})") for name in raw_cols
    }

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as df:
            quarantine.upsert(
                df.filter(f"{REASON} IS NOT NULL").select(*quarantine_schema.names)
            )
            replicator.handle(
                batch.with_rows(df.filter(f"{REASON} IS NULL").drop(*raw_cols, REASON))
            )

    validated_events.transform(
        lambda df: df.withColumns(raw_if_rejected)
    ).for_each_batch(process_batch)
    return quarantine


def divert_late_events(
    events: Stream, path: str, allowed_lateness_ms: int
) -> AppendLog:
    """Store events partitioned by `timeliness` (late or on_time), along with the watermark used.

    An event is late if its source time is more than `allowed_lateness_ms` behind the maximum across
    all earlier batches. Spark's built-in watermark drops such events; this job keeps them. The
    watermark is committed with each batch, so restarts and replays classify events the same way.
    """

    def with_timeliness(df: DataFrame, max_source_ms: int | None) -> DataFrame:
        watermark = F.try_subtract(
            F.lit(max_source_ms).cast("bigint"), F.lit(allowed_lateness_ms)
        )
        timeliness = F.when(F.col(SOURCE_MS) < watermark, LATE).otherwise(ON_TIME)
        return df.withColumns({"watermark_ms": watermark, "timeliness": timeliness})

    log = AppendLog(
        events.spark, path, with_timeliness(events.rows, None).schema, ["timeliness"]
    )

    def process_batch(batch: Batch) -> None:
        max_source_ms = log.last_notes().get("newest_ms")
        updated_max_ms = F.greatest(F.max(SOURCE_MS), F.lit(max_source_ms))
        log.append(
            with_timeliness(batch.rows, max_source_ms),
            batch.token,
            newest_ms=updated_max_ms,
        )

    events.for_each_batch(process_batch, once_per_position=True)
    return log
