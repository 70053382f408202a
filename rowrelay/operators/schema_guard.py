"""Validate a batch schema against a target schema by exact column name and type.

Column order and nullability are ignored. Columns are never widened, narrowed or dropped to match.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Raised when a batch schema does not match its target. The message lists both schemas."""

    def __init__(self, batch: StructType, target: StructType):
        self.batch_fields = _fields(batch)
        self.target_fields = _fields(target)
        mismatched_fields = self.batch_fields ^ self.target_fields
        super().__init__(
            f"the batch does not match its target in {_format_fields(mismatched_fields)}"
            f"; batch: {_format_fields(self.batch_fields)}; target: {_format_fields(self.target_fields)}"
        )


def require_same_columns(batch: StructType, target: StructType) -> None:
    """Raise `SchemaMismatch` unless both schemas have the same columns."""
    if _fields(batch) != _fields(target):
        raise SchemaMismatch(batch, target)


def require_columns(batch: StructType, target: StructType) -> None:
    """Raise `SchemaMismatch` unless the batch has every column of the target."""
    if not _fields(batch) >= _fields(target):
        raise SchemaMismatch(batch, target)


def diff_against_catalog(
    batch_types: Mapping[str, str], catalog: DataFrame
) -> DataFrame:
    """Return the differences between a batch's {name: type} mapping and each catalog target.

    `catalog` has one row per target_name and field_name, with its field_type.
    """
    type_map = F.create_map(
        *(F.lit(text) for pair in batch_types.items() for text in pair)
    )
    batch_fields = (
        catalog.select("target_name")
        .distinct()
        .select(
            "*",
            F.explode(type_map.cast("map<string,string>")).alias(
                "field_name", "batch_type"
            ),
        )
    )
    target_fields = catalog.selectExpr(
        "target_name", "field_name", "field_type AS target_type"
    )
    return (
        batch_fields.join(target_fields, ["target_name", "field_name"], "full")
        .filter("NOT batch_type <=> target_type")
        .selectExpr(
            "target_name",
            "field_name",
            """CASE WHEN target_type IS NULL THEN 'only_in_batch'
                    WHEN batch_type IS NULL THEN 'only_in_target'
                    ELSE 'type_differs' END AS difference""",
            "batch_type",
            "target_type",
        )
    )


def _fields(schema: StructType) -> set[tuple[str, str]]:
    return {(field.name, field.dataType.simpleString()) for field in schema}


def _format_fields(fields: set[tuple[str, str]]) -> str:
    return (
        "["
        + ", ".join(f"{name} {type_name}" for name, type_name in sorted(fields))
        + "]"
    )
