"""Subscribe to a feed and consume it in micro-batches or through a streaming sink."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowrelay.files import Location
from rowrelay.operators.changes import each_position_once
from rowrelay.scratch import Scratch
from rowrelay.sources.feeds import EARLIEST, Feed, RedeliveryScope, Start
from rowrelay.streaming.positions import process_unseen_rows

# Without this, a cached shuffle keeps all its partitions and a small batch writes many tiny files.
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class Batch:
    """One micro-batch.

    `token` is an idempotency key: it is stable across replays but, unlike `id`, is never reused by
    another checkpoint. `scratch` holds intermediate tables until the batch completes.
    """

    rows: DataFrame
    id: int
    token: str
    label: str | None
    scratch: Scratch

    def with_rows(self, rows: DataFrame) -> "Batch":
        return replace(self, rows=rows)


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame with its source feed and checkpoint location."""

    rows: DataFrame
    feed: Feed
    checkpoint: str

    @property
    def spark(self) -> SparkSession:
        return self.feed.spark

    def transform(
        self, operator: Callable[..., DataFrame], *args, **kwargs
    ) -> "Stream":
        return replace(self, rows=operator(self.rows, *args, **kwargs))

    def select(self, *columns: Column | str) -> "Stream":
        return replace(self, rows=self.rows.select(*columns))

    def for_each_batch(
        self,
        handler: Callable[[Batch], None],
        once_per_position: bool = False,
        mode: str = "append",
    ) -> None:
        """Call `handler` on every batch. If it raises, the stream stops with that batch uncommitted.

        `once_per_position` deduplicates redelivered messages. This is stateless if the feed only
        redelivers within a batch. If duplicates can span batches, positions are stored with the
        checkpoint, and `handler` receives rows backed by a cache.
        """
        dedup_scope = self.feed.repeats if once_per_position else RedeliveryScope.NEVER
        errors = []

        def run_batch(rows: DataFrame, batch_id: int) -> None:
            token = f"{self._query_id}/{batch_id}"
            label = self.feed.label(batch_id)
            try:
                with Scratch(self.spark) as scratch:
                    self._without(
                        dedup_scope,
                        Batch(rows, batch_id, token, label, scratch),
                        handler,
                    )
                self.feed.batch_done(batch_id)
            except Exception as error:
                errors.append(error)
                raise

        try:
            self._run(self.rows.writeStream.outputMode(mode).foreachBatch(run_batch))
        except StreamingQueryException:
            if errors:
                # Spark propagates only the text of a Python exception, so re-raise the original.
                raise errors[-1] from errors[-1].__cause__
            raise

    def write_to(self, sink_format: str, options: Mapping[str, str]) -> None:
        """Append every row using a connector's native streaming sink."""
        self._run(self.rows.writeStream.format(sink_format).options(**options))

    def write_files(self, path: str) -> DataFrame:
        """Append every row to a Parquet folder exactly once, and return the folder's contents."""
        Location(self.spark, path).make_folder()
        self.write_to("parquet", {"path": path})
        return self.spark.read.schema(self.rows.schema).parquet(path)

    def _without(
        self,
        dedup_scope: RedeliveryScope,
        batch: Batch,
        handler: Callable[[Batch], None],
    ) -> None:
        def call_handler(rows: DataFrame) -> None:
            handler(batch.with_rows(rows))

        if dedup_scope is RedeliveryScope.ANY_BATCH:
            # Batches run in the query's cloned session, so this setting does not affect the caller's.
            batch.rows.sparkSession.conf.set(_COALESCE_CACHED_SETTING, True)
            with cached(each_position_once(batch.rows), StorageLevel.DISK_ONLY) as rows:
                process_unseen_rows(
                    rows,
                    batch.token,
                    f"{self.checkpoint}/seen",
                    batch.scratch,
                    call_handler,
                )
        else:
            call_handler(
                each_position_once(batch.rows)
                if dedup_scope is RedeliveryScope.SAME_BATCH
                else batch.rows
            )

    @cached_property
    def _query_id(self) -> str:
        """The query id that Spark assigned when the checkpoint was first used."""
        return (Location(self.spark, self.checkpoint) / "metadata").read_json()["id"]

    def _run(self, writer: DataStreamWriter) -> None:
        self.feed.run(writer.option("checkpointLocation", self.checkpoint))


def subscribe(feed: Feed, checkpoint: str, start: Start = EARLIEST) -> Stream:
    """Stream the messages of `feed` from `start`, or resume from `checkpoint` if it was used before."""
    return Stream(feed.stream(checkpoint, start), feed, checkpoint)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a batch for the duration of the context, so that it is parsed only once when reused."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
