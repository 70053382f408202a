"""An append-only table with idempotent writes: a replayed batch is stored only once.

    attempts/<n>.json                          written before write attempt n starts
    data/<partition columns>/attempt=<n>/...   data files of that attempt
    commits/<m>.json                           written after an attempt completes

Readers skip uncommitted attempts, so nothing has to be overwritten or deleted. The latest commit
is enough to identify those attempts, regardless of the size of the log.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowrelay.files import Journal, Location
from rowrelay.functions.rows import quoted

_ATTEMPT = "attempt"


@dataclass(frozen=True)
class _Commit:
    """A committed batch and the resulting log state. The defaults represent an empty log."""

    token: str | None = None
    attempt: int = -1
    notes: dict = field(default_factory=dict)
    abandoned: Sequence[int] = ()
    total_rows: int = 0


class AppendLog:
    """An append-only log at `path`. Supports a single writer and any number of readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._columns = [quoted(name) for name in schema.names]
        self._stored = StructType([*schema, StructField(_ATTEMPT, LongType())])
        self._partition_by = partition_by
        self._format = file_format
        self._data = (Location(spark, path) / "data").make_folder()
        self._attempts = Journal(Location(spark, path) / "attempts")
        self._commits = Journal(Location(spark, path) / "commits")

    def holds(self, token: str) -> bool:
        """Return whether `token` identifies the last committed batch."""
        return self._last().token == token

    def append(self, rows: DataFrame, token: str, **metrics: Column) -> None:
        """Append a batch, unless `token` matches the last committed batch.

        `metrics` are aggregates over the rows. Their values are committed atomically with the rows,
        so a job can keep a small amount of state that is always consistent with its output.
        """
        last_commit = self._last()
        if last_commit.token == token:
            return
        attempt = self._attempts.append({"token": token})
        observation = Observation()
        metric_columns = [
            value.alias(name)
            for name, value in {"rows": F.count("*"), **metrics}.items()
        ]
        (
            rows.observe(observation, *metric_columns)
            .selectExpr(*self._columns, f"{attempt}L AS {_ATTEMPT}")
            .write.save(
                self._data.path, self._format, "append", [*self._partition_by, _ATTEMPT]
            )
        )
        abandoned = [*last_commit.abandoned, *range(last_commit.attempt + 1, attempt)]
        total_rows = last_commit.total_rows + observation.get["rows"]
        self._commits.append(
            asdict(_Commit(token, attempt, observation.get, abandoned, total_rows))
        )

    def last_notes(self) -> dict:
        """Return the metrics of the last committed batch, including its `rows` count."""
        return self._last().notes

    def last_batch(self) -> DataFrame:
        """Read the last committed batch without listing the files of other batches."""
        last_commit = self._last()
        batch_glob = (
            self._data
            / f"{'*/' * len(self._partition_by)}{_ATTEMPT}={last_commit.attempt}"
        )
        batch_df = self._files(
            [batch_glob.path] if last_commit.notes.get("rows") else []
        )
        return batch_df.selectExpr(*self._columns)

    def row_count(self) -> int:
        return self._last().total_rows

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._finished([self._data.path])

    def read_partitions(self, values: Iterable[int]) -> DataFrame:
        """Read rows whose first partition column is in `values`, listing only those partitions."""
        folders = (
            self._data / f"{self._partition_by[0]}={value:d}" for value in values
        )
        return self._finished([folder.path for folder in folders if folder.exists()])

    def _finished(self, paths: list[str]) -> DataFrame:
        last_commit = self._last()
        attempt = F.col(_ATTEMPT)
        is_committed = (attempt <= last_commit.attempt) & ~attempt.isin(
            list(last_commit.abandoned)
        )
        return self._files(paths).filter(is_committed).selectExpr(*self._columns)

    def _last(self) -> _Commit:
        return _Commit(**self._commits.last() or {})

    def _files(self, paths: list[str]) -> DataFrame:
        options = {"basePath": self._data.path} if paths else {}
        return self._data.spark.read.load(paths, self._format, self._stored, **options)
