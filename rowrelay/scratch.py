"""Scratch space on the cluster's shared storage, where data survives executor loss."""

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rowrelay.files import Location, ManagedDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowrelay-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of completed steps' shuffle files before the next step writes more.

    Spark's ContextCleaner relies on JVM garbage collection, which it only requests every 30
    minutes. Listeners keep a reference to the last query, so run a trivial one first to release it.
    """
    spark.range(0).collect()
    spark._jvm.System.gc()


class Scratch:
    """Materializes intermediate tables to truncate lineage and avoid recomputing reused inputs.

    As a context manager, it deletes its tables on exit. Without `with`, the tables are left in
    place for lazily evaluated DataFrames that still read them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder: ManagedDirectory | None = None

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        if self._folder:
            self._folder.remove()

    def new_folder(self) -> Location:
        self._folder = self._folder or ManagedDirectory(
            get_shared_folder(self._spark), "scratch-"
        )
        return ManagedDirectory(self._folder, "table-")

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `df` as a scratch table and return a DataFrame that reads it."""
        return write_table(df, self.new_folder().path, partition_by)

    def keep_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
        """Like `keep`, but also return the aggregate `metric`, computed in the same pass."""
        observation = Observation()
        materialized_df = self.keep(df.observe(observation, metric.alias("measure")))
        return materialized_df, observation.get["measure"]

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like `keep`, but also return the row count."""
        return self.keep_measured(df, F.expr("count(*)"))
