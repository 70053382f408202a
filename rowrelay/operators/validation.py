"""Detect schema violations and schema drift that permissive parsing would hide."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, VariantType

from rowrelay.functions.json_values import expected_kind, json_kind
from rowrelay.functions.rows import any_null, pushdown_barrier, has_key, quoted
from rowrelay.model import (
    ARRIVAL_TS,
    OP,
    POSITION_COLUMNS,
    REMOVE,
    SOURCE_MS,
    UPDATE,
    VALUE,
    MessageFormat,
)
from rowrelay.operators.changes import count_messages
from rowrelay.operators.keys import decode_struct_key, with_key
from rowrelay.operators.parsing import (
    AFTER,
    BEFORE,
    STRING_MAP_TYPE,
    PAYLOAD,
    parse_any_format,
    with_document,
    with_payload,
)

REASON = "reason"


def validate_events(
    messages: DataFrame,
    schema: StructType,
    add_keys: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Parse wrapped messages and add a rejection `reason` column, which is null for valid ones.

    The reason is the first that applies: tombstone, malformed, wrong_shape (no payload object),
    bad_key, or bad_field (a bigint field that holds something other than null or an integer).
    `add_keys` derives the `keys` from the parsed columns.
    """
    long_columns = [
        field.name for field in schema if isinstance(field.dataType, LongType)
    ]
    # A type mismatch parses as null, so only messages with a null bigint need reparsing as strings.
    raw_schema = StructType([StructField(name, StringType()) for name in long_columns])
    type_mismatches = [
        f"({name} IS NULL AND _sent.{name} IS NOT NULL)"
        for name in map(quoted, long_columns)
    ]
    reason = (
        F.when(F.expr(f"{VALUE} IS NULL"), "tombstone")
        .when(F.expr("_document IS NULL"), "malformed")
        .when(F.expr(f"_document.{PAYLOAD} IS NULL"), "wrong_shape")
        .when(~has_key(keys), "bad_key")
        .when(F.expr(" OR ".join(type_mismatches) or "false"), "bad_field")
    )
    return (
        with_document(messages, "_document", StructType().add(PAYLOAD, schema))
        .select("*", f"_document.{PAYLOAD}.*")
        .transform(add_keys)
        .transform(with_payload, "_sent", raw_schema, only_if=any_null(long_columns))
        .withColumn(REASON, pushdown_barrier(reason))
        .drop("_document", "_sent")
    )


def parse_alternate_format_events(
    messages: DataFrame, row_schema: StructType, key: str
) -> DataFrame:
    """Parse the valid events in bare or envelope format, decoding `key` in place.

    Applies the same key and field checks as `validate_events`. An update that changes the key
    emits a second row, flagged `_remove`, for the old key.
    """
    long_columns = [
        field.name for field in row_schema if isinstance(field.dataType, LongType)
    ]
    string_fields = [StructField(name, StringType()) for name in long_columns]
    image_schema = StructType([row_schema[key], *string_fields])
    envelope_schema = StructType().add(BEFORE, image_schema).add(AFTER, image_schema)
    envelope_schema.add("source", StructType().add("ts_ms", StringType()))
    raw_schema = (
        StructType(string_fields)
        .add(SOURCE_MS, StringType())
        .add(PAYLOAD, envelope_schema)
    )

    payload_path = f"_sent.{PAYLOAD}"
    image_expr = f"coalesce({payload_path}.{AFTER}, {payload_path}.{BEFORE})"
    envelope_exprs = {
        name: f"{image_expr}.{name}" for name in map(quoted, long_columns)
    }
    type_checks = [
        f"({name} IS NOT NULL OR if(shape = '{MessageFormat.BARE}', _sent.{name}, {expr}) IS NULL)"
        for name, expr in (
            envelope_exprs | {SOURCE_MS: f"{payload_path}.source.ts_ms"}
        ).items()
    ]
    new_key = F.col(quoted(key))
    old_key = decode_struct_key(
        F.col(f"{payload_path}.{BEFORE}")[key], row_schema[key].dataType
    )
    key_changed = (F.col(OP) == UPDATE) & (old_key != new_key)
    remove_flags = F.when(key_changed, F.lit([True, False])).otherwise(F.lit([False]))
    return (
        parse_any_format(messages, row_schema, key)
        .transform(with_key, key, key)
        .filter((F.col("shape") != MessageFormat.WRAPPED.value) & new_key.isNotNull())
        .transform(with_document, "_sent", raw_schema)
        .filter(" AND ".join(type_checks))
        .withColumn(REMOVE, F.explode(remove_flags))
        .withColumn(key, F.when(F.col(REMOVE), old_key).otherwise(new_key))
        .drop("_sent", "shape")
    )


def find_undeclared_fields(messages: DataFrame, schema: StructType) -> DataFrame:
    """Find payload fields missing from `schema`, with message counts and first and last arrival."""
    undeclared_fields = (
        with_payload(messages, "members", STRING_MAP_TYPE)
        .select(
            *POSITION_COLUMNS,
            ARRIVAL_TS,
            F.explode("members").alias("field_name", "text"),
        )
        .filter(~F.col("field_name").isin(schema.names))
        .withColumn("filled", F.expr("text IS NOT NULL"))
    )
    arrival_aggs = {"first_seen": (F.min, ARRIVAL_TS), "last_seen": (F.max, ARRIVAL_TS)}
    return (
        count_messages(undeclared_fields, ["field_name", "filled"], **arrival_aggs)
        .groupBy("field_name")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("sum(if(filled, messages, 0)) AS filled_messages"),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
        )
    )


def compute_field_conformance(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count absent, null, valid and mistyped values per arrival day and declared field."""
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in schema.names]
    )
    type_columns = {f"kind_{index}": field for index, field in enumerate(schema)}
    payload_types = (
        with_payload(messages, PAYLOAD, variant_schema)
        .filter(f"{PAYLOAD} IS NOT NULL")
        .select(
            *POSITION_COLUMNS,
            F.to_date(ARRIVAL_TS).alias("arrival_day"),
            *(
                json_kind(F.expr(f"{PAYLOAD}.{quoted(f.name)}")).alias(c)
                for c, f in type_columns.items()
            ),
        )
    )
    # Combinations of JSON types have low cardinality, so aggregate before unpivoting by field.
    field_structs = [
        F.struct(
            F.lit(field.name).alias("field_name"),
            F.expr(f"'{expected_kind(field.dataType)}' AS expected"),
            F.expr(f"{type_column} AS kind"),
        )
        for type_column, field in type_columns.items()
    ]
    predicates = {
        "n_absent": "kind IS NULL",
        "n_null": "kind = 'null'",
        "n_ok": "kind = expected",
        "n_wrong_kind": "kind NOT IN ('null', expected)",
    }
    return (
        count_messages(payload_types, ["arrival_day", *type_columns])
        .select("arrival_day", "messages", F.inline(F.array(*field_structs)))
        .groupBy("arrival_day", "field_name")
        .agg(
            *(
                F.expr(f"sum(if({predicate}, messages, 0)) AS {n}")
                for n, predicate in predicates.items()
            )
        )
    )
