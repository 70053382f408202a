"""The table layout and merge interface shared by all keyed targets."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from rowrelay.functions.rows import quoted
from rowrelay.model import MESSAGE_SCHEMA, POSITION_COLUMNS, REMOVE

BUCKET = "_bucket"
VERSION = "_version"

MAX_FILES_PER_TASK = 16


class NullKeyError(ValueError):
    """Raised when a batch contains null primary keys. The entire batch is rejected."""

    def __init__(self, count: int):
        super().__init__(f"refused {count} row(s) with a null key")
        self.count = count


@dataclass(frozen=True)
class Layout:
    """The schema, primary key, ordering and bucketing of a keyed table.

    When two rows share a key, the one with the greater `order_by` value is kept (nulls sort lowest).
    On a tie, or without `order_by`, the last write wins. `order_by` may include message position
    columns that are not in the schema; these are stored as hidden columns.
    Rows are hashed into `buckets` by `hash_columns`, which default to the full primary key. If
    `buckets` is not set, each rewrite chooses a bucket count based on the table size.
    """

    schema: StructType
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    buckets: int | None = None
    hash_columns: Sequence[str] = ()

    def __post_init__(self):
        names = self.schema.names
        all_names = [name.lower() for name in (*names, BUCKET, REMOVE, VERSION)]
        if len(set(all_names)) < len(all_names):
            raise ValueError(
                f"{names} repeats a name or uses {BUCKET}, {REMOVE} or {VERSION}"
            )
        if not self.keys or not set(self.keys) <= set(names):
            raise ValueError(
                f"the key {list(self.keys)} must be one or more of {names}"
            )
        if not set(self.hash_columns) <= set(self.keys):
            raise ValueError("hash columns must be key columns")
        if not set(self.order_by) <= {*names, *POSITION_COLUMNS}:
            raise ValueError(f"cannot order by {list(self.order_by)}: unknown column")
        if self.buckets is not None and self.buckets < 1:
            raise ValueError("a table needs at least one bucket")

    @property
    def hidden(self) -> list[StructField]:
        return [
            MESSAGE_SCHEMA[name]
            for name in self.order_by
            if name not in self.schema.names
        ]

    @property
    def hashed(self) -> tuple[str, ...]:
        return tuple(self.hash_columns or self.keys)

    @property
    def shuffles_by_bucket(self) -> bool:
        """Whether writes should shuffle by bucket to limit the number of files per task."""
        return (self.buckets or 0) > MAX_FILES_PER_TASK

    def bucket(self) -> Column:
        """Return a row's bucket ID using Spark's bucketing hash. Requires a fixed bucket count."""
        if not self.buckets:
            raise ValueError("the table has no fixed number of buckets")
        return F.expr(
            f"pmod(hash({', '.join(map(quoted, self.hashed))}), {self.buckets})"
        )

    def declared_schema(self) -> StructType:
        """Return the schema with key columns non-nullable and all other columns nullable."""
        fields = [
            StructField(f.name, f.dataType, f.name not in self.keys)
            for f in self.schema
        ]
        return StructType(fields)

    def to_json(self) -> dict:
        return {
            "schema": self.declared_schema().jsonValue(),
            "keys": list(self.keys),
            "order_by": list(self.order_by),
            "buckets": self.buckets,
            "hash_columns": list(self.hashed),
        }

    @classmethod
    def from_json(cls, record: dict) -> "Layout":
        return cls(**record | {"schema": StructType.fromJson(record["schema"])})


class Target(Protocol):
    """The interface for a replication target. `KeyedTable` is the built-in implementation."""

    def layout(self) -> Layout:
        """Return the table's current schema, primary key and ordering."""

    def read(self) -> DataFrame:
        """Read the table's current rows."""

    def row_count(self) -> int:
        """Return the table's current row count."""
        return self.read().count()

    def merge(self, rows: DataFrame) -> object:
        """Merge rows with unique keys. Implementations must fully evaluate `rows` exactly once."""
