"""Preserve the exact digits of fractional JSON numbers that are parsed into string fields.

Spark's JSON parser converts these numbers to doubles, which reformats them and can lose precision.
In the few messages that contain them, they are marked and quoted before parsing and restored
afterwards. The expression builders here take and return SQL strings.
"""

import uuid
from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rowrelay.functions.rows import quoted

# Random sentinel, so it cannot collide with message content.
FRACTION_MARKER = f"_{uuid.uuid4().hex[:16]}"

_FRACTION_CANDIDATE_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"
# Group 2 is the next unquoted number with a fraction or exponent; group 1 is the text before it.
_NEXT_FRACTION_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?=\s*[,\]}])"
)


def needs_fraction_marking(data_type: DataType) -> bool:
    """Return whether a type has string fields and no fractional fields (which need raw numbers)."""
    has_strings = StringType() in iter_leaf_types(data_type)
    return has_strings and not any(
        isinstance(leaf, FractionalType) for leaf in iter_leaf_types(data_type)
    )


def may_contain_fraction(json_expr: str) -> str:
    return f"{json_expr} RLIKE r'{_FRACTION_CANDIDATE_PATTERN}'"


def mark_fractions(json_expr: str) -> str:
    return f"""regexp_replace({json_expr}, r'{_NEXT_FRACTION_PATTERN}', '$1"{FRACTION_MARKER}$2{FRACTION_MARKER}"')"""


def unmark_fractions(value_expr: str, data_type: DataType, depth: int = 0) -> str:
    """Restore the original numbers in the strings of a value parsed from `mark_fractions` output."""
    lambda_var = f"_item{depth}"
    match data_type:
        case StringType():
            return f"""regexp_replace({value_expr}, '"?{FRACTION_MARKER}([^_]*){FRACTION_MARKER}"?', '$1')"""
        case ArrayType():
            return f"transform({value_expr}, {lambda_var} -> {unmark_fractions(lambda_var, data_type.elementType, depth + 1)})"
        case MapType():
            restored_expr = unmark_fractions(lambda_var, data_type.valueType, depth + 1)
            return f"transform_values({value_expr}, ({lambda_var}_name, {lambda_var}) -> {restored_expr})"
        case StructType() if StringType() in iter_leaf_types(data_type):
            source_expr, source_schema = value_expr, data_type
            if len(set(map(str.lower, data_type.names))) < len(data_type):
                source_schema = StructType(
                    [StructField(f"f{i}", f.dataType) for i, f in enumerate(data_type)]
                )
                source_expr = f"CAST({value_expr} AS {_sql_type(source_schema)})"
            field_exprs = (
                unmark_fractions(f"{source_expr}.{quoted(f.name)}", f.dataType, depth)
                for f in source_schema
            )
            struct_expr = (
                f"CAST(struct({', '.join(field_exprs)}) AS {_sql_type(data_type)})"
            )
            return f"if({value_expr} IS NULL, NULL, {struct_expr})"
    return value_expr


def iter_leaf_types(data_type: DataType) -> Iterator[DataType]:
    """Recursively yield the leaf types of struct fields, array elements and map values."""
    match data_type:
        case StructType():
            for field in data_type:
                yield from iter_leaf_types(field.dataType)
        case ArrayType():
            yield from iter_leaf_types(data_type.elementType)
        case MapType():
            yield from iter_leaf_types(data_type.valueType)
        case _:
            yield data_type


def _sql_type(data_type: DataType) -> str:
    match data_type:
        case StructType():
            fields = (
                f"{quoted(field.name)}: {_sql_type(field.dataType)}"
                for field in data_type
            )
            return f"STRUCT< {', '.join(fields)} >"
        case ArrayType():
            return f"ARRAY< {_sql_type(data_type.elementType)} >"
        case MapType():
            return f"MAP< STRING, {_sql_type(data_type.valueType)} >"
    return data_type.simpleString()
