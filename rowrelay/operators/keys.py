"""Decode the encoded primary key of a change table or stream into a bigint column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from rowrelay.functions.binary import (
    SQL_KEY_DECODER,
    from_base64,
    register_key_decoder,
    unsigned_long,
)
from rowrelay.functions.rows import pushdown_barrier, quoted


def decode_struct_key(encoded_key: Column, key_type: DataType) -> Column:
    """Decode a (scale, value) struct key as an unsigned integer, ignoring the scale.

    The value is binary with an explicit schema and a base64 string with an inferred one. Returns
    null if the input is not a struct or has no such field.
    """
    if isinstance(key_type, StructType) and "value" in key_type.names:
        value = _get_field_case_sensitive(encoded_key, key_type, "value")
        match key_type["value"].dataType:
            case BinaryType():
                return unsigned_long(value)
            case StringType():
                return unsigned_long(from_base64(value))
    return F.lit(None).cast("bigint")


def with_key(rows: DataFrame, source: str, name: str) -> DataFrame:
    """Decode the key in column `source` into column `name`, replacing it if the names match."""
    key = decode_struct_key(F.col(quoted(source)), rows.schema[source].dataType)
    return rows.withColumn(name, pushdown_barrier(key))


def has_encoded_key(schema: StructType, source: str) -> bool:
    """Return whether `schema` has a struct column named `source` (case-sensitive)."""
    return source in schema.names and isinstance(schema[source].dataType, StructType)


def with_key_if_present(rows: DataFrame, source: str, name: str) -> DataFrame:
    """Apply `with_key` if the schema has an encoded key; otherwise return `rows` unchanged."""
    return (
        with_key(rows, source, name) if has_encoded_key(rows.schema, source) else rows
    )


def with_key_from_sql(rows: DataFrame, source: str, name: str) -> DataFrame:
    """Like `with_key`, but use the SQL function, which stays registered for later queries."""
    register_key_decoder(rows.sparkSession)
    return rows.withColumn(name, F.expr(f"{SQL_KEY_DECODER}({quoted(source)}.value)"))


def _get_field_case_sensitive(
    struct: Column, struct_type: StructType, name: str
) -> Column:
    """Return a field by exact name, even if an inferred struct has names differing only in case."""
    if [field_name.lower() for field_name in struct_type.names].count(
        name.lower()
    ) == 1:
        return struct[name]
    indexed_type = StructType(
        [StructField(f"_{i}", f.dataType) for i, f in enumerate(struct_type)]
    )
    return struct.cast(indexed_type)[f"_{struct_type.names.index(name)}"]
