"""Builders for messages and feeds. All names, addresses and numbers in the tests are synthetic."""

import base64
import json
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowrelay.model import MESSAGE_SCHEMA
from rowrelay.scratch import Scratch
from rowrelay.sources.replay import ReplayFeed

MONDAY = datetime(2025, 3, 3)
MONDAY_MS = 1_740_960_000_000


def to_minimal_bytes(number: int) -> bytes:
    return number.to_bytes(
        max(number, ~number).bit_length() // 8 + 1, "big", signed=True
    )


def encode_variable_decimal(unscaled: int, scale: int | None = 0) -> dict:
    """Encode a variable-scale decimal in its JSON form: a scale and a base64 unscaled value."""
    return {
        "scale": scale,
        "value": base64.b64encode(to_minimal_bytes(unscaled)).decode(),
    }


def event(key: int, email=None, op="u", ms=0, deleted="false", **fields) -> dict:
    metadata = {
        "__op": op,
        "__table": "CUSTOMERS",
        "__source_ts_ms": ms,
        "__deleted": deleted,
    }
    return {"ID": encode_variable_decimal(key), "EMAIL": email, **metadata, **fields}


def make_message(
    offset: int, value, partition=0, day: float = 0, key: bytes | None = None
) -> tuple:
    """Build a topic message row. `value` is serialized as JSON unless it is bytes or None."""
    if not isinstance(value, bytes | None):
        value = json.dumps(value).encode()
    return offset, partition, MONDAY + timedelta(days=day), key, value


def wrapped(offset: int, *args, partition=0, day: float = 0, **fields) -> tuple:
    return make_message(offset, {"payload": event(*args, **fields)}, partition, day)


def make_arrow_table(data: Iterable[Sequence], schema: StructType | str) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, data: Iterable[Sequence], schema=MESSAGE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(data, schema), schema)


def write_parquet_file(
    path: Path, data: Iterable[Sequence], schema=MESSAGE_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(data, schema), path)


def make_feed(
    spark: SparkSession, *batches: list, schema=MESSAGE_SCHEMA, kind=ReplayFeed
):
    """Build a feed that delivers exactly the given batches of messages."""
    feed = kind(spark, Scratch(spark).new_folder().path, schema)
    for batch in batches:
        feed.add_batch(make_df(spark, batch, schema).coalesce(1))
    return feed


def rows(result: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, result.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def to_multiset(columns: Sequence[str], data: Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset that ignores row and column order but counts duplicates."""

    def round_if_float(value):
        return round(value, 9) if isinstance(value, float) else value

    return Counter(
        tuple(sorted(zip(columns, map(round_if_float, row)))) for row in data
    )


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in data_dir.glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


@contextmanager
def configured(spark: SparkSession, settings: dict):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
