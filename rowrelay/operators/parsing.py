"""Parse raw JSON messages into typed columns.

A value that is not a single well-formed JSON object parses to all nulls. Within an object, missing
or mistyped fields become null without affecting the others. Field names are case-sensitive, and a
string field accepts any value as compact JSON text. Numbers in that text keep their original digits
unless the schema also has a fractional field. For duplicate keys, the last value is used. Each
function parses a message once.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowrelay.functions import fractions
from rowrelay.functions.binary import from_base64
from rowrelay.functions.fractions import FRACTION_MARKER
from rowrelay.functions.json_values import json_string
from rowrelay.functions.rows import pushdown_barrier, quoted
from rowrelay.model import (
    DELETE,
    DELETED,
    OP,
    SOURCE_MS,
    SOURCE_TABLE,
    VALUE,
    MessageFormat,
    event_schema,
)

PAYLOAD = "payload"
BEFORE, AFTER = "before", "after"
ROW_PATHS = {
    MessageFormat.BARE: [],
    MessageFormat.WRAPPED: [PAYLOAD],
    MessageFormat.ENVELOPE: [PAYLOAD, AFTER],
}

STRING_MAP_TYPE = MapType(StringType(), StringType())

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Match an escaped unpaired surrogate, which does not encode a valid character.
_HIGH_HALF = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW_HALF = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE_PATTERN = (
    rf"(?<!\\)(?:{_HIGH_HALF}(?!{_LOW_HALF})|(?<!{_HIGH_HALF}){_LOW_HALF})"
)
_PARSED = "_parsed"
_HAS_FRACTION = "_has_fraction"


def message_text() -> Column:
    """Decode the full raw message value as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(VALUE).cast("string"))


def with_document(
    messages: DataFrame,
    name: str,
    declared: DataType,
    path: Sequence[str] = (),
    only_if: Column | None = None,
) -> DataFrame:
    """Parse the JSON field at `path` as type `declared` and add it as column `name`.

    An empty path selects the whole value. The column is null for malformed JSON. Messages that do
    not satisfy `only_if` are not parsed and also yield null.
    """
    wire_type = document_type = _wire_type(declared)
    for field_name in reversed(path):
        document_type = StructType().add(field_name, document_type)
    if VariantType() in fractions.iter_leaf_types(wire_type):
        messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    has_fraction, value_sql = "false", name
    if fractions.needs_fraction_marking(wire_type):
        has_fraction = fractions.may_contain_fraction(f"string({VALUE})")
        value_sql = f"if({_HAS_FRACTION}, {fractions.unmark_fractions(name, wire_type)}, {name})"

    should_parse = F.lit(True) if only_if is None else only_if
    frame = F.from_json(
        F.when(should_parse, _framed_value()), _frame_type(document_type), _STRICT_JSON
    )
    parsed = (
        messages.withColumn(_HAS_FRACTION, should_parse & F.expr(has_fraction))
        .withColumn(name, frame)
        .withColumn(name, _extract_from_frame(name, document_type, path))
    )
    if isinstance(wire_type, MapType):
        parsed = parsed.withColumn(name, F.expr(_deduplicate_map_keys(name)))
    parsed = parsed.withColumn(name, pushdown_barrier(F.expr(value_sql))).drop(
        _HAS_FRACTION
    )
    return _decode_wire_columns(parsed, {name: declared})


def with_payload(
    messages: DataFrame, name: str, declared: DataType, only_if: Column | None = None
) -> DataFrame:
    """Parse the `payload` field as type `declared` and add it as column `name`."""
    return with_document(messages, name, declared, [PAYLOAD], only_if)


def parse_events(
    messages: DataFrame,
    schema: StructType,
    shape: MessageFormat = MessageFormat.WRAPPED,
) -> DataFrame:
    """Add a column for each field of `schema`. Envelopes are read from their after image.

    No messages are dropped. Name collisions are resolved by `disambiguate_column_names`.
    """
    input_columns = messages.columns
    output_names = disambiguate_column_names(schema.names, input_columns)
    parsed = (
        with_document(messages, _PARSED, _wire_type(schema), ROW_PATHS[shape])
        .selectExpr(*map(quoted, input_columns), f"{_PARSED}.*")
        .toDF(*input_columns, *output_names.values())
    )
    return _decode_wire_columns(
        parsed, {output_names[field.name]: field.dataType for field in schema}
    )


def parse_envelopes(messages: DataFrame, row_schema: StructType) -> DataFrame:
    """Add the `before` and `after` images, operation, source table and source timestamp."""
    return with_payload(
        messages, _PARSED, _wire_type(_envelope_schema(row_schema))
    ).select(
        *messages.columns,
        *(
            _from_wire(F.col(f"{_PARSED}.{image}"), row_schema).alias(image)
            for image in (BEFORE, AFTER)
        ),
        F.expr(f"{_PARSED}.op AS {OP}"),
        F.expr(f"{_PARSED}.source.table AS {SOURCE_TABLE}"),
        F.expr(f"{_PARSED}.source.ts_ms AS {SOURCE_MS}"),
    )


def parse_metadata(messages: DataFrame, shape: MessageFormat) -> DataFrame:
    """Add only the operation and source timestamp, which every message format provides."""
    if shape == MessageFormat.ENVELOPE:
        return parse_envelopes(messages, StructType()).drop(BEFORE, AFTER, SOURCE_TABLE)
    metadata_schema = StructType().add(OP, StringType()).add(SOURCE_MS, LongType())
    return parse_events(messages, metadata_schema, shape)


def parse_any_format(
    messages: DataFrame, row_schema: StructType, marker_field: str
) -> DataFrame:
    """Detect each message's format, parse it accordingly and record the format in `shape`.

    A message with a row image is an envelope and is read from its after image, falling back to the
    before image. Otherwise, the location of the struct field `marker_field` determines the format.
    Adds the `row_schema` and metadata columns, which are all null if no format matches.
    """
    event_type = event_schema(row_schema)
    payload_type = StructType([*event_type, *_envelope_schema(row_schema)])
    document_type = _wire_type(
        StructType([*event_type, StructField(PAYLOAD, payload_type)])
    )
    root, payload = _PARSED, f"{_PARSED}.{PAYLOAD}"
    format_sql = f"""CASE
        WHEN {payload}.{AFTER} IS NOT NULL OR {payload}.{BEFORE} IS NOT NULL THEN '{MessageFormat.ENVELOPE}'
        WHEN {payload}.{quoted(marker_field)} IS NOT NULL THEN '{MessageFormat.WRAPPED}'
        WHEN {root}.{quoted(marker_field)} IS NOT NULL THEN '{MessageFormat.BARE}' END"""

    def select_by_format(field_name: str, envelope_sql: str) -> Column:
        return F.expr(f"""CASE shape WHEN '{MessageFormat.ENVELOPE}' THEN {envelope_sql}
                WHEN '{MessageFormat.WRAPPED}' THEN {payload}.{quoted(field_name)}
                WHEN '{MessageFormat.BARE}' THEN {root}.{quoted(field_name)} END""")

    image = f"coalesce({payload}.{AFTER}, {payload}.{BEFORE})"
    return (
        with_document(messages, _PARSED, document_type)
        .withColumn("shape", F.expr(format_sql))
        .select(
            *messages.columns,
            "shape",
            *(
                _from_wire(
                    select_by_format(f.name, f"{image}.{quoted(f.name)}"), f.dataType
                ).alias(f.name)
                for f in row_schema
            ),
            select_by_format(OP, f"{payload}.op").alias(OP),
            select_by_format(SOURCE_TABLE, f"{payload}.source.table").alias(
                SOURCE_TABLE
            ),
            select_by_format(SOURCE_MS, f"{payload}.source.ts_ms").alias(SOURCE_MS),
            select_by_format(DELETED, f"string({payload}.op <=> '{DELETE}')").alias(
                DELETED
            ),
        )
    )


def disambiguate_column_names(
    field_names: Iterable[str], reserved_names: Iterable[str] = ()
) -> dict[str, str]:
    """Map each field name to a unique column name, appending underscores to resolve collisions.

    JSON distinguishes "email" from "EMAIL" but Spark does not, so inferred schemas may need this.
    """
    used_names = {name.lower() for name in reserved_names}
    column_names = {}
    for field_name in field_names:
        name = field_name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[field_name] = name
    return column_names


def _framed_value() -> Column:
    """Wrap the value as "[<value>,<sentinel>]", or return null if it lacks a final closing brace.

    from_json stops after the first value and can recover from syntax errors. Framing forces it to
    keep reading, so only well-formed input yields two elements with the sentinel second.
    Lone surrogates are replaced with U+FFFD because Spark's variant functions raise an error on
    field names that contain one.
    """
    text = f"string({VALUE})"
    marked = f"if({_HAS_FRACTION}, {fractions.mark_fractions(text)}, {text})"
    sanitized = rf"regexp_replace({marked}, r'{_LONE_SURROGATE_PATTERN}', '\uFFFD')"
    return F.expr(
        rf"""CASE WHEN endswith({text}, '}}') OR {text} RLIKE r'}}\s+\z' THEN concat(
            '[', if(contains({text}, r'\u'), {sanitized}, {marked}), ',{{"{FRACTION_MARKER}":""}}]') END"""
    )


def _frame_type(document_type: DataType) -> ArrayType:
    if isinstance(document_type, StructType):
        document_type = StructType(
            [*document_type, StructField(FRACTION_MARKER, StringType())]
        )
    return ArrayType(document_type)


def _extract_from_frame(
    frame: str, document_type: DataType, path: Sequence[str]
) -> Column:
    """Extract the field at `path` from a parsed frame, or null unless it ends with the sentinel."""
    sentinel = f"{frame}[1]['{FRACTION_MARKER}']"
    if isinstance(document_type, VariantType):
        sentinel = f"try_variant_get({frame}[1], '$.{FRACTION_MARKER}', 'string')"
    is_valid = f"size({frame}) = 2 AND {sentinel} IS NOT NULL"
    value = F.expr(f"if({is_valid}, {'.'.join([f'{frame}[0]', *path])}, NULL)")
    if path or not isinstance(document_type, StructType):
        return value
    return (
        value.dropFields(FRACTION_MARKER)
        if document_type.fields
        else F.when(value.isNotNull(), F.struct())
    )


def _deduplicate_map_keys(map_column: str) -> str:
    """Build SQL that keeps the last entry for each map key, as the parser retains duplicates."""
    keys = f"map_keys({map_column})"
    is_last = f"(entry, at) -> NOT array_contains(slice({keys}, at + 2, size({keys})), entry.key)"
    return f"""if(size(array_distinct({keys})) = size({keys}), {map_column},
        map_from_entries(filter(map_entries({map_column}), {is_last})))"""


def _envelope_schema(row_schema: StructType) -> StructType:
    source_schema = StructType().add("table", StringType()).add("ts_ms", LongType())
    images_schema = StructType().add(BEFORE, row_schema).add(AFTER, row_schema)
    return images_schema.add("op", StringType()).add("source", source_schema)


def _contains_binary(declared: DataType) -> bool:
    if isinstance(declared, StructType):
        return any(_contains_binary(field.dataType) for field in declared)
    return isinstance(declared, BinaryType)


def _wire_type(declared: DataType) -> DataType:
    """Replace the binary types in `declared` with variants, to be decoded by `_from_wire`.

    The JSON parser's built-in base64 decoding can drop the rest of a message after one invalid
    field, and reading the field as a string would misinterpret the number 1234 as base64 text.
    """
    if isinstance(declared, StructType):
        return StructType(
            [StructField(f.name, _wire_type(f.dataType)) for f in declared]
        )
    return VariantType() if isinstance(declared, BinaryType) else declared


def _decode_wire_columns(df: DataFrame, declared: Mapping[str, DataType]) -> DataFrame:
    """Convert the given columns from their wire types to their declared types."""
    decoded_columns = {
        name: _from_wire(F.col(quoted(name)), data_type)
        for name, data_type in declared.items()
        if _contains_binary(data_type)
    }
    return df.withColumns(decoded_columns) if decoded_columns else df


def _from_wire(value: Column, declared: DataType) -> Column:
    if isinstance(declared, BinaryType):
        return from_base64(json_string(value))
    if not _contains_binary(declared):
        return value
    fields = [
        _from_wire(value[field.name], field.dataType).alias(field.name)
        for field in declared
    ]
    return F.when(value.isNotNull(), F.struct(*fields))
