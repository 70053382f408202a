"""Replay stored messages as a stream, for backfills and for running jobs without a broker.

Spark's file source splits micro-batches only at file boundaries. If a stored topic's files do not
align with the desired batches, it is first copied to a staging directory in one pass without a
shuffle. A feed keeps the staged copy and its own state in `folder`, so a new feed with the same
folder and checkpoint resumes where the previous one stopped.
"""

import math
from collections.abc import Iterable
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowrelay.files import Journal, Location, ManagedDirectory
from rowrelay.model import ARRIVAL_TS, MESSAGE_SCHEMA, OFFSET, VALUE
from rowrelay.sources.feeds import FolderFeed, RedeliveryScope

DEFAULT_BATCHES = 3
# Below this many messages, task startup overhead exceeds the parsing time.
MIN_FILE_ROWS = 5_000

_SEGMENT = "segment"
# By default, the file source ignores files more than a week older than the newest it has seen.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class SegmentInbox:
    """Publishes queued *segments* (message directories) atomically, one at a time, to an inbox."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)
        self._watched = (self._folder / "inbox").make_folder()
        self._journal = Journal(self._folder / "queue")
        self.path = self._watched.path
        self.additions = [
            self._journal.read(index) for index in range(self._journal.length())
        ]

    @property
    def segments(self) -> list[dict]:
        return [segment for entry in self.additions for segment in entry["segments"]]

    def new_folder(self) -> Location:
        return ManagedDirectory(self._folder, "staged-")

    def queue(
        self, segments: Iterable[tuple[Location, str | None]], **metadata
    ) -> None:
        """Atomically enqueue (folder, label) pairs. Folders must be at or under a `new_folder`."""
        prefix_len = len(self._folder.path) + 1
        records = [
            {"folder": folder.path[prefix_len:], "label": label}
            for folder, label in segments
        ]
        entry = {"segments": records, **metadata}
        self._journal.append(entry)
        self.additions.append(entry)

    def deliver(self, index: int) -> bool:
        """Publish a segment. Returns False if it does not exist or is already published."""
        segments = self.segments
        destination = self._watched / str(index)
        if index >= len(segments) or destination.exists():
            return False
        (self._folder / segments[index]["folder"]).move_to(destination)
        return True


class ReplayFeed(FolderFeed):
    """Replays messages with explicit batch boundaries. Supports only a single checkpoint.

    Each batch is one segment, published after the previous batch completes, so a batch can span
    any number of files and tasks.
    """

    repeats = RedeliveryScope.SAME_BATCH

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType = MESSAGE_SCHEMA
    ):
        self._inbox = SegmentInbox(spark, folder)
        options = {"recursiveFileLookup": True, **_NO_FILE_AGE_LIMIT_OPTIONS}
        super().__init__(spark, self._inbox.path, options, schema=schema)

    @property
    def additions(self) -> int:
        """The number of enqueue operations on this folder, including those by earlier feeds."""
        return len(self._inbox.additions)

    def add_batch(self, messages: DataFrame, label: str | None = None) -> None:
        """Enqueue `messages` as a single batch, even if empty."""
        staging_dir = self._inbox.new_folder()
        messages.write.parquet(staging_dir.path)
        self._inbox.queue([(staging_dir, label)])

    def add_by_offset(
        self, messages: DataFrame, batches: int = DEFAULT_BATCHES
    ) -> None:
        """Enqueue up to `batches` offset ranges of roughly equal size, in offset order."""
        percentiles = [(index + 1) / batches for index in range(batches)]
        quantiles = F.percentile_approx(OFFSET, percentiles, 100 * batches)
        count, upper_bounds = messages.agg(F.count("*"), quantiles).first()
        segment_expr = " + ".join(
            f"int({OFFSET} > {bound})" for bound in upper_bounds or [0]
        )
        staging_dir = self._stage(messages, F.expr(segment_expr), count / batches)
        folders = (staging_dir / f"{_SEGMENT}={index}" for index in range(batches))
        self._inbox.queue((folder, None) for folder in folders if folder.exists())

    def add_by_day(self, messages: DataFrame, empty_days: bool = False) -> None:
        """Enqueue one date-labelled batch per arrival day. `empty_days` adds batches for gaps."""
        counts = dict(messages.groupBy(F.to_date(ARRIVAL_TS)).count().collect())
        staging_dir = self._stage(
            messages, F.to_date(ARRIVAL_TS), sum(counts.values()) / max(1, len(counts))
        )
        days = sorted(counts)
        if empty_days and days:
            days = [
                days[0] + timedelta(n) for n in range((days[-1] - days[0]).days + 1)
            ]
        for day in set(days) - counts.keys():
            messages.limit(0).write.parquet((staging_dir / f"{_SEGMENT}={day}").path)
        self._inbox.queue((staging_dir / f"{_SEGMENT}={day}", str(day)) for day in days)

    def label(self, batch_id: int) -> str | None:
        return self._inbox.segments[batch_id]["label"]

    def batch_done(self, batch_id: int) -> None:
        self._inbox.deliver(batch_id + 1)

    def run(self, writer: DataStreamWriter) -> None:
        """Finish any uncommitted batch from a previous run, then process the remaining segments."""
        # If the sink does not call `batch_done`, each query start processes only one batch.
        for index in range(len(self._inbox.segments)):
            if self._inbox.deliver(index) or index == 0:
                query = writer.start()
                try:
                    query.processAllAvailable()
                finally:
                    query.stop()

    def _stage(
        self, messages: DataFrame, segment_col: Column, rows_per_batch: float
    ) -> Location:
        staging_dir = self._inbox.new_folder()
        rows_per_file = max(
            MIN_FILE_ROWS,
            rows_per_batch / _min_files_per_batch(self.spark, rows_per_batch),
        )
        writer = _make_message_writer(
            messages.withColumn(_SEGMENT, segment_col), rows_per_file
        )
        writer.partitionBy(_SEGMENT).parquet(staging_dir.path)
        return staging_dir


class UnorderedFeed(FolderFeed):
    """Streams the stored topic at `path` in roughly `batches` batches of whole files.

    Use it for jobs whose result does not depend on delivery order. The topic is read in place
    unless it has too few files for that many batches, in which case they are first split into
    smaller files. Either way, a restart resumes from the checkpoint and picks up new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        folder: str,
        schema: StructType = MESSAGE_SCHEMA,
        batches: int = DEFAULT_BATCHES,
    ):
        super().__init__(spark, path, _NO_FILE_AGE_LIMIT_OPTIONS, schema=schema)
        files = self.retained().inputFiles()
        inbox = SegmentInbox(spark, folder)
        if not inbox.additions:
            inbox.queue([], in_place=len(files) >= max(batches, 2), files=[])
        if not inbox.additions[0]["in_place"]:
            self._cut_up(files, inbox, batches)
            self.path, self.options["recursiveFileLookup"] = inbox.path, True
            files = self.retained().inputFiles()
        files_per_batch = (
            math.ceil(len(files) / batches) if len(files) >= 2 * batches else 1
        )
        self.options["maxFilesPerTrigger"] = files_per_batch

    def _cut_up(self, files: list[str], inbox: SegmentInbox, batches: int) -> None:
        processed_files = [file for entry in inbox.additions for file in entry["files"]]
        if new_files := sorted(set(files) - set(processed_files)):
            messages = self.spark.read.schema(self.schema).parquet(
                *map(unquote, new_files)
            )
            row_count = messages.count()
            staging_dir = inbox.new_folder()
            # All but one input partition may write an extra partial file beyond the target count.
            extra_files = messages.rdd.getNumPartitions() - 1
            target_files = (
                batches * _min_files_per_batch(self.spark, row_count / batches)
                - extra_files
            )
            _make_message_writer(
                messages, row_count / max(batches, target_files)
            ).parquet(staging_dir.path)
            inbox.queue([(staging_dir, None)], files=new_files)
        for index in range(len(inbox.segments)):
            inbox.deliver(index)


def replay_by_offset(
    messages: DataFrame, folder: str, batches: int = DEFAULT_BATCHES
) -> ReplayFeed:
    """Replay messages in offset order, simulating a rate-limited consumer reading from a broker."""
    feed = ReplayFeed(messages.sparkSession, folder, messages.schema)
    if not feed.additions:
        feed.add_by_offset(messages, batches)
    return feed


def replay_by_day(
    messages: DataFrame, folder: str, empty_days: bool = False
) -> ReplayFeed:
    """Replay one arrival day per batch, simulating a job scheduled daily."""
    feed = ReplayFeed(messages.sparkSession, folder, messages.schema)
    if not feed.additions:
        feed.add_by_day(messages, empty_days)
    return feed


def _min_files_per_batch(spark: SparkSession, rows_per_batch: float) -> int:
    """Return the minimum number of files per batch needed to keep the cores busy."""
    return max(
        1,
        min(
            spark.sparkContext.defaultParallelism, int(rows_per_batch // MIN_FILE_ROWS)
        ),
    )


def _make_message_writer(messages: DataFrame, rows_per_file: float) -> DataFrameWriter:
    options = {
        "maxRecordsPerFile": math.ceil(rows_per_file),
        # Values rarely repeat and are never searched, so skip dictionary encoding and statistics.
        "parquet.enable.dictionary": False,
        f"parquet.column.statistics.enabled#{VALUE}": False,
    }
    return messages.write.options(**options)
