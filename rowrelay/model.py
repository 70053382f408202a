"""Column names, schemas and constants for messages and change events, shared by all jobs."""

from enum import StrEnum

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TOPIC = "topic"
OFFSET = "msg_offset"
PARTITION = "msg_partition"
ARRIVAL_TS = "msg_ts"
MESSAGE_KEY = "msg_key"
VALUE = "msg_value"

# A position identifies a message within its topic, and orders the changes of a key.
POSITION_COLUMNS = (OFFSET, PARTITION)

MESSAGE_SCHEMA = StructType(
    [
        StructField(OFFSET, LongType()),
        StructField(PARTITION, IntegerType()),
        StructField(ARRIVAL_TS, TimestampNTZType()),
        StructField(MESSAGE_KEY, BinaryType()),
        StructField(VALUE, BinaryType()),
    ]
)

# Metadata fields that the producer adds to every change event.
OP = "__op"
SOURCE_TABLE = "__table"
SOURCE_MS = "__source_ts_ms"
DELETED = "__deleted"

METADATA_FIELDS = (
    StructField(OP, StringType()),
    StructField(SOURCE_TABLE, StringType()),
    StructField(SOURCE_MS, LongType()),
    StructField(DELETED, StringType()),
)

# The producer's operation codes: create, update, snapshot read and delete.
CREATE, UPDATE, READ, DELETE = "c", "u", "r", "d"

# Wire format of a variable-scale decimal: a big-endian two's-complement integer times 10^-scale.
VARIABLE_DECIMAL = StructType(
    [StructField("scale", IntegerType()), StructField("value", BinaryType())]
)

# Optional boolean flags that tell a target to delete the row or skip the change, not upsert it.
REMOVE = "_remove"
IGNORE = "_ignore"


class MessageFormat(StrEnum):
    """The layout of the change event within a message."""

    WRAPPED = "wrapped"  # {"payload": EVENT}
    BARE = "bare"  # EVENT
    ENVELOPE = "envelope"  # {"payload": {"before": ROW, "after": ROW, "source": ..., "op": ...}}


def event_schema(row_schema: StructType) -> StructType:
    """Return the change event schema: the source table's columns followed by the metadata."""
    return StructType([*row_schema.fields, *METADATA_FIELDS])


def message_id_columns(columns: list[str]) -> list[str]:
    """Return the columns that identify a message: its position, plus its topic if present."""
    return [TOPIC, *POSITION_COLUMNS] if TOPIC in columns else list(POSITION_COLUMNS)
