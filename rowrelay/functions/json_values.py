"""Inspect JSON values as Spark variants, for type information that schema-based parsing loses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StructType,
)

# Maps the first three letters of the type reported by schema_of_variant to a JSON kind.
_KIND_BY_TYPE = """map(
    'VOI', 'null', 'OBJ', 'struct', 'ARR', 'array', 'BOO', 'boolean',
    'BIG', 'bigint', 'DEC', 'double', 'DOU', 'double', 'STR', 'string')"""


def json_kind(variant: Column) -> Column:
    """Return the kind: null, struct, array, boolean, bigint, double or string; SQL null if absent."""
    return F.try_element_at(
        F.expr(_KIND_BY_TYPE), F.substring(F.schema_of_variant(variant), 1, 3)
    )


def expected_kind(data_type: DataType) -> str:
    """Return the JSON kind that values of a Spark type are serialised as."""
    match data_type:
        case StructType() | MapType():
            return "struct"
        case ArrayType():
            return "array"
        case BooleanType():
            return "boolean"
        case IntegralType():
            return "bigint"
        case FractionalType():
            return "double"
        case _:
            return "string"


def json_string(variant: Column) -> Column:
    """Extract a JSON string value. Other kinds give null, since only strings cast to binary."""
    return variant.try_cast("binary").cast("string")
