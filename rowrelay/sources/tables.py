"""Batch readers for the Parquet tables in a data directory."""

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowrelay.files import Location
from rowrelay.model import MESSAGE_SCHEMA, TOPIC

BYTES_PER_BUCKET = 512 << 20
# Stay below Spark's limit of 100,000 buckets.
MAX_BUCKETS = 65_536
_FILE_SAMPLE_SIZE = 100


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_topic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored topic, with one row per message delivery."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, name))


def read_topics(spark: SparkSession, data_dir: str, names: Iterable[str]) -> DataFrame:
    """Read and union several stored topics, adding a `topic` column to identify the source."""
    return union_all(
        read_topic(spark, data_dir, name).select(F.lit(name).alias(TOPIC), "*")
        for name in names
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame by scanning zero files, which avoids starting a Python worker."""
    return spark.read.schema(schema).parquet()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_if_small(messages: DataFrame) -> DataFrame:
    """Repartition an input with too few partitions so that parsing runs on all cores.

    Inputs with enough partitions are returned unchanged, so large topics are never shuffled.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    return (
        messages.repartition(cores)
        if 2 * messages.rdd.getNumPartitions() <= cores
        else messages
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of `df`, sampling them if there are many."""
    files = df.inputFiles()
    sampled_files = files[:: len(files) // _FILE_SAMPLE_SIZE + 1]
    sizes = [Location(df.sparkSession, unquote(file)).size() for file in sampled_files]
    return sum(sizes) * len(files) // max(1, len(sizes))


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a bucket count from the input size of `df`, with at least one bucket per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        MAX_BUCKETS,
        max(cores, 1 << (estimate_input_bytes(df) // BYTES_PER_BUCKET).bit_length()),
    )
