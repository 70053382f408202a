"""Jobs that inspect, persist, route, compact and publish topics."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from rowrelay.functions.binary import apply_decimal_scale, decode_signed_integer
from rowrelay.model import (
    ARRIVAL_TS,
    DELETED,
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    OP,
    POSITION_COLUMNS,
    SOURCE_MS,
    TOPIC,
    VALUE,
    MessageFormat,
)
from rowrelay.operators import inference
from rowrelay.operators.changes import each_position_once, for_target, keyed_only
from rowrelay.operators.keys import with_key, with_key_if_present
from rowrelay.operators.maintenance import compact_messages, build_snapshot_messages
from rowrelay.operators.parsing import (
    AFTER,
    PAYLOAD,
    message_text,
    parse_any_format,
    parse_events,
    with_document,
)
from rowrelay.operators.routes import UNROUTED, Route
from rowrelay.plans.inputs import (
    BARE,
    BUSINESS_FIELDS,
    CUSTOMER_EVENT_SCHEMA,
    CUSTOMER_ROW_SCHEMA,
    ENCODED_KEY,
    ENVELOPES,
    EXTRACT_MS,
    KEY,
    STOCK,
    STOCK_EVENT,
    WRAPPED,
    JobWorkspace,
    read_extract,
)
from rowrelay.scratch import write_table
from rowrelay.sources.feeds import EARLIEST, LATEST, FolderFeed
from rowrelay.sources.replay import SegmentInbox
from rowrelay.sources.tables import (
    read_topic,
    read_topics,
    repartition_if_small,
    union_all,
)
from rowrelay.streaming.console import show_and_store
from rowrelay.streaming.routing import land_as_text, route_by_table
from rowrelay.streaming.stream import subscribe

logger = logging.getLogger(__name__)

DISPLAY_KEY = "ID_numeric"
VALUE_BYTES = f"bigint(length({VALUE})) AS value_bytes"


def shown_changes(messages: DataFrame) -> DataFrame:
    """Decode customer messages for display, including the operation and delete flag."""
    events = with_key(
        parse_events(messages, CUSTOMER_EVENT_SCHEMA), ENCODED_KEY, DISPLAY_KEY
    )
    return for_target(events, [DISPLAY_KEY, *BUSINESS_FIELDS, OP, DELETED])


def inspect_topic(
    spark: SparkSession,
    data_dir: str,
    preview: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Print the decoded customer topic to the console and return one row per message.

    Nothing is filtered, so the output matches what replication receives: tombstones and malformed
    messages appear as rows of nulls. `preview` limits the number of rows printed per batch.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, WRAPPED)
    changes = subscribe(feed, workspace.checkpoint).transform(shown_changes)
    stream = changes.transform(lambda df: df.drop(*POSITION_COLUMNS))
    return show_and_store(stream, workspace.path("transcript"), preview=preview).read()


def inspect_inferred_after_images(
    spark: SparkSession,
    data_dir: str,
    preview: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Infer and print the schema up front, then use it to print each envelope's after image.

    Returns each message's position, decoded key and business fields as strings.
    """
    workspace = JobWorkspace(spark, work_dir)
    messages = read_topic(spark, data_dir, ENVELOPES)
    try:
        schema = inference.frozen_schema(
            workspace.folder / "schema.json", lambda: inference.infer_schema(messages)
        )
    except inference.NoMessagesError as error:
        logger.error("%s", error)
        schema = StructType()
    print(schema.treeString(), flush=True)
    after_schema = inference.struct_at(schema, PAYLOAD, AFTER)

    # The inferred type validates a value, but casting it to string may change its formatting.
    inferred_fields = [
        after_schema[name] for name in BUSINESS_FIELDS if name in after_schema.names
    ]
    raw_names = [
        field.name
        for field in inferred_fields
        if not inference.has_one_spelling(field.dataType)
    ]

    def decode_messages(df: DataFrame) -> DataFrame:
        df = df.select(
            *POSITION_COLUMNS, VALUE, F.lit(None).cast("bigint").alias(DISPLAY_KEY)
        )
        if raw_names:
            raw_schema = StructType(
                [StructField(name, StringType()) for name in raw_names]
            )
            df = with_document(df, "_sent", raw_schema, [PAYLOAD, AFTER])
        events = parse_events(df, after_schema, MessageFormat.ENVELOPE).drop(VALUE)
        return with_key_if_present(events, ENCODED_KEY, DISPLAY_KEY)

    def as_string(name: str) -> Column:
        if name in raw_names:
            return F.when(F.col(name).isNotNull(), F.col("_sent")[name])
        return (F.col(name) if name in after_schema.names else F.lit(None)).cast(
            "string"
        )

    output_columns = [
        *POSITION_COLUMNS,
        DISPLAY_KEY,
        *(as_string(name).alias(name) for name in BUSINESS_FIELDS),
    ]
    feed = workspace.stored_feed(data_dir, ENVELOPES)
    stream = subscribe(feed, workspace.checkpoint).transform(decode_messages)
    return show_and_store(
        stream, workspace.path("transcript"), output_columns, ["_sent"], preview
    ).read()


def start_earliest_or_latest(
    spark: SparkSession,
    data_dir: str,
    started_on: date = date(2025, 3, 5),
    work_dir: str | None = None,
) -> DataFrame:
    """Compare an "earliest" and a "latest" subscriber that both first start on `started_on`.

    Both stop, then restart once the rest of the topic has arrived. "earliest" receives every
    message; "latest" receives only those past each partition's highest offset at its first start.
    Returns the `start_mode`, position, arrival time and size of each message received.
    """
    workspace = JobWorkspace(spark, work_dir)
    messages = read_topic(spark, data_dir, WRAPPED)
    is_backlog = F.to_date(ARRIVAL_TS) < started_on

    def consume(feed: FolderFeed, start_mode: str) -> DataFrame:
        columns = [
            f"'{start_mode}' AS start_mode",
            *POSITION_COLUMNS,
            ARRIVAL_TS,
            VALUE_BYTES,
        ]
        stream = subscribe(feed, workspace.path(f"{start_mode}/checkpoint"), start_mode)
        return stream.transform(lambda df: df.selectExpr(*columns)).write_files(
            workspace.path(f"{start_mode}/received")
        )

    inbox = SegmentInbox(spark, workspace.path(WRAPPED))
    feed = FolderFeed(spark, inbox.path, {"recursiveFileLookup": True})
    for segment_index, segment_filter in enumerate((is_backlog, ~is_backlog)):
        if segment_index == len(inbox.segments):
            staging_dir = inbox.new_folder()
            messages.filter(segment_filter).write.parquet(staging_dir.path)
            inbox.queue([(staging_dir, None)])
        inbox.deliver(segment_index)
        received_dfs = [consume(feed, start_mode) for start_mode in (EARLIEST, LATEST)]
    return union_all(received_dfs)


def land_message_text(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the customer topic as text files by arrival day, to keep it past broker retention.

    Every message is stored exactly once, even if it is not valid JSON, and can be replayed with
    `parse_landed_messages`. Returns the position, `arrival_day` and `json_str` from the files.
    """
    workspace = JobWorkspace(spark, work_dir)
    feed = workspace.stored_feed(data_dir, WRAPPED, MESSAGE_SCHEMA.names)
    landing_log = land_as_text(
        subscribe(feed, workspace.checkpoint), workspace.path("landed")
    )
    return landing_log.read().select(*POSITION_COLUMNS, "arrival_day", "json_str")


def route_by_source_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Consume the customer and stock topics together and write one log per source table.

    Messages are routed by source table name, not by topic; those matching neither table go to
    `unrouted`. Returns each message's topic, position, `route`, key and operation.
    """
    workspace = JobWorkspace(spark, work_dir)
    routes = {
        "customers": Route("CUSTOMERS", CUSTOMER_EVENT_SCHEMA),
        "stock": Route("STOCK", STOCK_EVENT),
    }
    feed = workspace.stored_feeds(data_dir, [WRAPPED, STOCK])
    logs = route_by_table(
        subscribe(feed, workspace.checkpoint), routes, workspace.path("routes")
    )
    route_dfs = {
        name: log.read().withColumn("route", F.lit(name)) for name, log in logs.items()
    }
    common_columns = [TOPIC, *POSITION_COLUMNS, "route"]
    return union_all(
        [
            with_key(route_dfs["customers"], ENCODED_KEY, KEY).select(
                *common_columns, KEY, OP
            ),
            route_dfs["stock"].selectExpr(
                *common_columns, "SKU AS sku", "WAREHOUSE AS warehouse", OP
            ),
            route_dfs[UNROUTED].select(*common_columns),
        ]
    ).select(*common_columns, KEY, "sku", "warehouse", OP)


def normalize_mixed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize keyed changes from all customer topics, in any message format, into one log.

    This also recovers messages that a producer sent to the wrong topic. Each row has the topic,
    position, `shape`, key, business columns, operation and source timestamp.
    """
    messages = repartition_if_small(
        read_topics(spark, data_dir, [WRAPPED, BARE, ENVELOPES])
    )
    events = with_key(
        parse_any_format(messages, CUSTOMER_ROW_SCHEMA, ENCODED_KEY), ENCODED_KEY, KEY
    )
    business_columns = [f"{field} AS {field.lower()}" for field in BUSINESS_FIELDS]
    columns = [TOPIC, *POSITION_COLUMNS, "shape", KEY, *business_columns, OP, SOURCE_MS]
    change_log = keyed_only(events, [KEY]).selectExpr(*columns)
    return write_table(
        each_position_once(change_log), JobWorkspace(spark).path("change_log")
    )


def decode_signed_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each non-null unit cost in the stock topic exactly, using its sign and scale.

    Returns the original `cost_scale` and `unscaled` integer, and `unit_cost` rounded to four
    decimal places. Values that cannot be decoded or exceed 38 digits are null.
    """
    messages = repartition_if_small(read_topic(spark, data_dir, STOCK))
    events = parse_events(messages, StructType([STOCK_EVENT["UNIT_COST"]]))
    costs = events.filter("UNIT_COST IS NOT NULL").select(
        *POSITION_COLUMNS, "UNIT_COST.*"
    )
    unit_cost = apply_decimal_scale(
        F.col("unscaled"), F.col("scale"), DecimalType(38, 4)
    )
    return (
        each_position_once(costs)
        .withColumn("unscaled", decode_signed_integer(F.col("value")))
        .select(
            *POSITION_COLUMNS,
            F.col("scale").alias("cost_scale"),
            "unscaled",
            unit_cost.alias("unit_cost"),
        )
    )


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the customer topic compacted to the latest message per key, for fast replay.

    Keys whose latest message is a tombstone are dropped. Returns the position and size of each
    retained message, and the number of messages it `superseded`.
    """
    compacted_df = compact_messages(read_topic(spark, data_dir, WRAPPED))
    stored_df = write_table(compacted_df, JobWorkspace(spark).path("topic"))
    return stored_df.selectExpr(*POSITION_COLUMNS, VALUE_BYTES, "superseded")


def publish_snapshot_messages(
    spark: SparkSession, data_dir: str, partitions: int = 8
) -> DataFrame:
    """Write the customer export as snapshot messages, to seed a topic that any job here can read.

    Returns each customer's `id`, base64-encoded key and message text, read back from the output.
    """
    export_df = read_extract(spark, data_dir).toDF(*CUSTOMER_ROW_SCHEMA.names)
    messages = build_snapshot_messages(
        export_df, ENCODED_KEY, "CUSTOMERS", EXTRACT_MS, partitions
    )
    stored_df = write_table(messages, JobWorkspace(spark).path("topic"))
    encoded_key = F.get_json_object(
        F.col(MESSAGE_KEY).cast("string"), f"$.{ENCODED_KEY}.value"
    )
    return stored_df.select(
        encoded_key.alias("id_base64"), message_text().alias("json_str")
    ).select(
        decode_signed_integer(F.unbase64("id_base64")).cast("bigint").alias("id"), "*"
    )
