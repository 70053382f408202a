"""Input tables, declared schemas and working directories for the built-in jobs."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowrelay.files import Location, ManagedDirectory
from rowrelay.functions.clock import midnight_ms
from rowrelay.functions.rows import pushdown_barrier
from rowrelay.model import (
    ARRIVAL_TS,
    MESSAGE_SCHEMA,
    METADATA_FIELDS,
    POSITION_COLUMNS,
    VALUE,
    VARIABLE_DECIMAL,
    MessageFormat,
    event_schema,
)
from rowrelay.operators.changes import latest_per_key
from rowrelay.operators.keys import decode_struct_key, with_key
from rowrelay.operators.parsing import (
    AFTER,
    BEFORE,
    parse_envelopes,
    parse_events,
    parse_metadata,
)
from rowrelay.scratch import get_shared_folder
from rowrelay.sinks.batch_log import BatchLog
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout
from rowrelay.sources.feeds import MergedFeed
from rowrelay.sources.replay import (
    UnorderedFeed,
    ReplayFeed,
    replay_by_day,
    replay_by_offset,
)
from rowrelay.sources.tables import (
    read_table,
    read_topic,
    read_topics,
    repartition_if_small,
    table_path,
    union_all,
)

logger = logging.getLogger(__name__)

WRAPPED = "wrapped_messages"
BARE = "bare_messages"
ENVELOPES = "envelope_messages"
STOCK = "stock_messages"
TOPIC_FORMATS = {
    WRAPPED: MessageFormat.WRAPPED,
    BARE: MessageFormat.BARE,
    ENVELOPES: MessageFormat.ENVELOPE,
    STOCK: MessageFormat.WRAPPED,
}

ARCHIVE = "change_archive"
REPLICA = "customer_replica"
EXTRACT = "customer_extract"
STOCK_REPLICA = "stock_replica"
SAVED_OFFSETS = "saved_offsets"
CATALOG = "target_columns"

# The source time at which the customer extract was taken.
EXTRACT_MS = midnight_ms(date(2025, 3, 8))

# Schema of the source CUSTOMERS table, using the field names in its messages.
CUSTOMER_ROW_SCHEMA = StructType(
    [
        StructField("ID", VARIABLE_DECIMAL),
        StructField("FIRST_NAME", StringType()),
        StructField("LAST_NAME", StringType()),
        StructField("EMAIL", StringType()),
        StructField("PHONE", StringType()),
        StructField("CREATED_AT", LongType()),
    ]
)
CUSTOMER_EVENT_SCHEMA = event_schema(CUSTOMER_ROW_SCHEMA)
ENCODED_KEY, *BUSINESS_FIELDS = CUSTOMER_ROW_SCHEMA.names

# The corresponding column names in the replica.
KEY = "id_numeric"
BUSINESS_COLUMNS = [name.lower() for name in BUSINESS_FIELDS]
REPLICA_COLUMNS = [KEY, *BUSINESS_COLUMNS, *(field.name for field in METADATA_FIELDS)]

# Schema of the source STOCK table.
STOCK_ROW = StructType(
    [
        StructField("WAREHOUSE", StringType()),
        StructField("SKU", LongType()),
        StructField("QUANTITY", LongType()),
        StructField("UNIT_COST", VARIABLE_DECIMAL),
    ]
)
STOCK_EVENT = event_schema(STOCK_ROW)
STOCK_KEYS = ["sku", "warehouse"]


class JobWorkspace:
    """Working directory for a job's checkpoint, state, logs and staged input.

    Given the `work_dir` of a previous run, the job resumes where that run stopped. Otherwise it
    starts from scratch in a new directory under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, work_dir: str | None = None):
        self.spark = spark
        self.folder = Location(
            spark, work_dir or ManagedDirectory(get_shared_folder(spark), "job-").path
        )
        self.checkpoint = self.path("checkpoint")
        logger.info("working in %s", self.folder.path)

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def batch_log(self) -> BatchLog:
        return BatchLog(self.spark, self.path("batch_log"))

    def loaded_table(
        self,
        initial_rows: DataFrame,
        keys: Sequence[str] = (KEY,),
        order_by: Sequence[str] = POSITION_COLUMNS,
    ) -> KeyedTable:
        """Return the job's keyed table, seeded on the first run with uniquely keyed `initial_rows`."""
        return self._table(Layout(initial_rows.schema, keys, order_by), initial_rows)

    def empty_table(
        self,
        schema: StructType,
        keys: Sequence[str] = (KEY,),
        order_by: Sequence[str] = POSITION_COLUMNS,
    ) -> KeyedTable:
        """Return the job's keyed table, created empty on the first run."""
        return self._table(Layout(schema, keys, order_by))

    def stored_feed(
        self,
        data_dir: str,
        topic: str,
        columns: Sequence[str] = (*POSITION_COLUMNS, VALUE),
    ) -> UnorderedFeed:
        """Return a topic as a stream, for jobs whose result does not depend on delivery order."""
        schema = StructType([MESSAGE_SCHEMA[name] for name in columns])
        return UnorderedFeed(
            self.spark, table_path(data_dir, topic), self.path(topic), schema
        )

    def stored_feeds(self, data_dir: str, topics: Sequence[str]) -> MergedFeed:
        """Merge the `stored_feed` of each topic, with all message columns, into one stream."""
        feeds = {
            name: self.stored_feed(data_dir, name, MESSAGE_SCHEMA.names)
            for name in topics
        }
        return MergedFeed(self.spark, feeds)

    def ordered_feed(self, data_dir: str, topic: str) -> ReplayFeed:
        """Replay a topic's positions and values as a stream, in offset order."""
        messages = read_topic(self.spark, data_dir, topic).select(
            *POSITION_COLUMNS, VALUE
        )
        return replay_by_offset(messages, self.path(topic))

    def daily_feed(
        self,
        data_dir: str,
        columns: Sequence[str] = (*POSITION_COLUMNS, VALUE),
        empty_days: bool = False,
    ) -> ReplayFeed:
        """Replay the customer topic's arrival time and `columns`, in one batch per arrival day."""
        messages = read_topic(self.spark, data_dir, WRAPPED).select(
            ARRIVAL_TS, *columns
        )
        return replay_by_day(messages, self.path(WRAPPED), empty_days)

    def _table(
        self, layout: Layout, initial_rows: DataFrame | None = None
    ) -> KeyedTable:
        table = KeyedTable(self.spark, self.path("table"))
        if not table.exists():
            table.reset(layout, initial_rows)
        return table


def customer_events(
    messages: DataFrame,
    only: Sequence[str] | None = None,
    shape: MessageFormat = MessageFormat.WRAPPED,
) -> DataFrame:
    """Parse customer messages and add the replica columns, or just those listed in `only`."""
    column_mapping = dict(zip(CUSTOMER_EVENT_SCHEMA.names, REPLICA_COLUMNS))
    pruned_schema = StructType(
        [
            f
            for f in CUSTOMER_EVENT_SCHEMA
            if only is None or column_mapping[f.name] in only
        ]
    )
    events = parse_events(messages, pruned_schema, shape)
    events = events.toDF(
        *messages.columns, *(column_mapping[name] for name in pruned_schema.names)
    )
    return with_key(events, KEY, KEY) if ENCODED_KEY in pruned_schema.names else events


def stock_events(messages: DataFrame) -> DataFrame:
    """Parse stock messages and add the sku, warehouse, quantity and metadata columns."""
    pruned_schema = StructType(
        [field for field in STOCK_EVENT if field.name != "UNIT_COST"]
    )
    return parse_events(messages, pruned_schema).toDF(
        *messages.columns, *map(str.lower, pruned_schema.names)
    )


def customer_image(image: Column, fields: Sequence[str] = BUSINESS_FIELDS) -> Column:
    """Map an envelope's row image to the replica's column names and decode its key."""
    key = decode_struct_key(image[ENCODED_KEY], VARIABLE_DECIMAL).alias(KEY)
    return F.struct(key, *(image[name].alias(name.lower()) for name in fields))


def read_customer_events(
    spark: SparkSession, data_dir: str, only: Sequence[str] | None = None
) -> DataFrame:
    """Batch-read the customer topic and parse it with `customer_events`."""
    return customer_events(
        repartition_if_small(read_topic(spark, data_dir, WRAPPED)), only
    )


def read_customer_images(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Batch-read the envelope topic, mapping each image's key and `fields` with `customer_image`."""
    row_schema = StructType(
        [CUSTOMER_ROW_SCHEMA[name] for name in (ENCODED_KEY, *fields)]
    )
    envelopes = parse_envelopes(
        repartition_if_small(read_topic(spark, data_dir, ENVELOPES)), row_schema
    )
    for column in (BEFORE, AFTER):
        envelopes = envelopes.withColumn(
            column, pushdown_barrier(customer_image(F.col(column), fields))
        )
    return envelopes


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived customer changes and decode their keys."""
    return with_key(read_table(spark, data_dir, ARCHIVE), "id", KEY)


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source customer extract with the replica's column names, deduplicated by key."""
    extract = read_table(spark, data_dir, EXTRACT).selectExpr(
        f"id AS {KEY}", *BUSINESS_COLUMNS
    )
    # Deduplicating by key leaves the rows partitioned for the downstream join or upsert.
    return latest_per_key(extract, [KEY], [KEY])


def read_all_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages of every topic and parse their operation and source time."""
    return union_all(
        parse_metadata(
            repartition_if_small(read_topics(spark, data_dir, [topic])), message_format
        )
        for topic, message_format in TOPIC_FORMATS.items()
    )
