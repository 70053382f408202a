"""Audit log of per-batch outcomes for a streaming job."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rowrelay.files import Journal, Location
from rowrelay.operators.changes import latest_per_key

logger = logging.getLogger(__name__)

_ENTRY_SCHEMA = """
    entry bigint, token string, batch_id bigint, label string, outcome string, received bigint,
    keyless bigint, to_write bigint, keys_written bigint, table_rows bigint, error string"""


@dataclass(frozen=True)
class BatchReport:
    """The outcome and row counts of one batch. Counts that were not computed are None."""

    token: str
    batch_id: int
    label: str | None
    outcome: str
    received: int | None = None
    keyless: int | None = None
    to_write: int | None = None
    keys_written: int | None = None
    table_rows: int | None = None
    error: str | None = None


class BatchLog:
    """Stores batch reports as JSON lines and also emits them through Python logging."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path).make_folder()
        self._journal = Journal(self._folder)

    def record(self, report: BatchReport) -> None:
        """Log a report and store it, unless it replays the last batch with the same outcome."""
        fields = {
            name: value for name, value in asdict(report).items() if value is not None
        }
        logger.log(logging.ERROR if report.error else logging.INFO, "%s", fields)
        last_entry = self._journal.last() or {}
        if (last_entry.get("token"), last_entry.get("outcome")) != (
            report.token,
            report.outcome,
        ):
            self._journal.append({"entry": self._journal.length(), **fields})

    def attempts(self) -> DataFrame:
        """Return all stored reports, including failures that later succeeded on retry."""
        return self._folder.spark.read.schema(_ENTRY_SCHEMA).json(self._folder.path)

    def read(self) -> DataFrame:
        """Return the latest report for each batch."""
        return latest_per_key(self.attempts(), ["token"], ["entry"]).drop(
            "entry", "token"
        )
