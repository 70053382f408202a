"""Read and write bucketed Parquet directories, so joins on the bucket key avoid shuffling them.

Spark only reads bucketing metadata from its catalog, so each directory is registered as an
external table just long enough to write it or plan a scan. Dropping the table keeps the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.functions.rows import quoted


def write_bucketed(
    df: DataFrame, path: str, columns: tuple[str, ...], buckets: int
) -> None:
    """Write `df` to a new bucketed directory. Each task writes one file per non-empty bucket."""
    writer = df.write.bucketBy(buckets, *columns).sortBy(*columns)
    with _temp_catalog_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=path)


@lru_cache(maxsize=32)
def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: tuple[str, ...],
    buckets: int,
) -> DataFrame:
    """Read a directory from `write_bucketed`. It must be immutable, as the scan is memoized."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({", ".join(map(quoted, columns))}) INTO {buckets} BUCKETS
            LOCATION '{escaped_path}'""")
        return spark.table(table_name)


def bucket_id_from_filename() -> Column:
    """Extract a row's bucket ID from its file name. Filtering on it prunes files before reading."""
    return F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).try_cast("int")


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"rowrelay_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
