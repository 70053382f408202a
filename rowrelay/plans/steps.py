"""Individual replication steps, each run as a batch job over a whole topic.

Use these to debug unexpected replica data by inspecting a step's output for each message. All of
them keep the message position and, like the stream, do not deduplicate redelivered messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from rowrelay.functions.rows import passes_flag_filter, passes_operation_filter
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators import parsing
from rowrelay.operators.changes import for_target
from rowrelay.operators.keys import with_key, with_key_from_sql
from rowrelay.plans.inputs import (
    BARE,
    CUSTOMER_EVENT_SCHEMA,
    CUSTOMER_ROW_SCHEMA,
    ENCODED_KEY,
    ENVELOPES,
    KEY,
    TOPIC_FORMATS,
    WRAPPED,
)
from rowrelay.plans.replication import flagged_changes
from rowrelay.plans.topics import shown_changes
from rowrelay.sources.tables import read_topic, repartition_if_small


def read_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer messages as unparsed text."""
    messages = read_topic(spark, data_dir, WRAPPED)
    return messages.select(*POSITION_COLUMNS, parsing.message_text().alias("json_str"))


def parse_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wrapped customer messages with the declared schema, leaving the key encoded."""
    return _with_raw_key(_parsed(spark, data_dir, WRAPPED, CUSTOMER_EVENT_SCHEMA))


def parse_bare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the unwrapped customer messages with the declared schema, leaving the key encoded."""
    return _with_raw_key(_parsed(spark, data_dir, BARE, CUSTOMER_EVENT_SCHEMA))


def extract_after_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each envelope's after image (all null for deletes), leaving the key encoded."""
    return _with_raw_key(_parsed(spark, data_dir, ENVELOPES, CUSTOMER_ROW_SCHEMA))


def decode_binary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer message's key as hex bytes and as a decoded integer."""
    encoded_keys = _parsed(
        spark, data_dir, WRAPPED, StructType([CUSTOMER_ROW_SCHEMA[ENCODED_KEY]])
    )
    decoded_keys = with_key(encoded_keys, ENCODED_KEY, KEY)
    return decoded_keys.selectExpr(
        *POSITION_COLUMNS, f"hex({ENCODED_KEY}.value) AS id_hex", KEY
    )


def decode_base64_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each after image's key as base64 text (as schema inference reads it) and as an integer."""
    string_key_schema = StructType().add(
        ENCODED_KEY, StructType().add("value", StringType())
    )
    decoded_keys = with_key(
        _parsed(spark, data_dir, ENVELOPES, string_key_schema), ENCODED_KEY, KEY
    )
    return decoded_keys.selectExpr(
        *POSITION_COLUMNS, f"{ENCODED_KEY}.value AS id_base64", KEY
    )


def replace_key_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unwrapped events with ID decoded in place by the SQL function."""
    events = _parsed(spark, data_dir, BARE, CUSTOMER_EVENT_SCHEMA)
    return with_key_from_sql(events, ENCODED_KEY, ENCODED_KEY)


def filter_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the unwrapped events to creates, updates and snapshot reads."""
    return replace_key_sql(spark, data_dir).filter(passes_operation_filter())


def filter_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wrapped events whose delete flag is neither null nor "true", with ID decoded."""
    events = with_key(
        _parsed(spark, data_dir, WRAPPED, CUSTOMER_EVENT_SCHEMA),
        ENCODED_KEY,
        ENCODED_KEY,
    )
    return events.filter(passes_flag_filter())


def project_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for a target that has the source's columns and skips deletes."""
    return for_target(filter_deleted(spark, data_dir), CUSTOMER_ROW_SCHEMA.names)


def project_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for the console: key, business fields, operation and delete flag."""
    return shown_changes(repartition_if_small(read_topic(spark, data_dir, WRAPPED)))


def rename_for_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for the replica: every event, with the replica's column names."""
    return flagged_changes(repartition_if_small(read_topic(spark, data_dir, WRAPPED)))


def _parsed(
    spark: SparkSession, data_dir: str, topic: str, schema: StructType
) -> DataFrame:
    messages = repartition_if_small(read_topic(spark, data_dir, topic))
    events = parsing.parse_events(messages, schema, TOPIC_FORMATS[topic])
    return events.select(*POSITION_COLUMNS, *schema.names)


def _with_raw_key(events: DataFrame) -> DataFrame:
    raw_key_exprs = [
        f"{ENCODED_KEY}.scale AS id_scale",
        f"hex({ENCODED_KEY}.value) AS id_hex",
    ]
    return events.selectExpr(
        *POSITION_COLUMNS,
        *raw_key_exprs,
        *events.drop(*POSITION_COLUMNS, ENCODED_KEY).columns,
    )
