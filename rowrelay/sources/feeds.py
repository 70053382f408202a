"""Streaming message sources. All feeds share the same columns, so any job can run on any feed."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from enum import Enum, auto

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from rowrelay.files import Location
from rowrelay.functions.clock import utc_time
from rowrelay.model import (
    ARRIVAL_TS,
    MESSAGE_KEY,
    MESSAGE_SCHEMA,
    OFFSET,
    PARTITION,
    TOPIC,
    VALUE,
)
from rowrelay.sources.offsets import (
    Offsets,
    at_or_after,
    load_offsets,
    get_next_offsets,
    save_offsets,
)
from rowrelay.sources.tables import union_all

EARLIEST, LATEST = "earliest", "latest"

# Starting position: EARLIEST (all retained history), LATEST (new messages only) or explicit offsets.
Start = str | Offsets

# Extra offsets to scan on the first sampling attempt, and the range's growth factor per retry.
_SAMPLE_OFFSETS, _SAMPLE_GROWTH = 1000, 16


class RedeliveryScope(Enum):
    """The scope within which a feed may redeliver the same partition and offset."""

    NEVER = auto()
    SAME_BATCH = auto()
    ANY_BATCH = auto()


class Feed(ABC):
    """Base class for message sources.

    By default, jobs stop after processing all available messages. Set `follow` to a trigger
    interval such as "10 seconds" to keep them running.
    """

    repeats = RedeliveryScope.ANY_BATCH

    def __init__(self, spark: SparkSession, follow: str | None = None):
        self.spark = spark
        self.follow = follow

    @abstractmethod
    def retained(self) -> DataFrame:
        """Read all currently retained messages as a batch DataFrame."""

    @abstractmethod
    def stream(self, checkpoint: str, start: Start = EARLIEST) -> DataFrame:
        """Read messages as a stream. `start` applies only the first time a checkpoint is used."""

    def opening(self, count: int) -> DataFrame:
        """Return messages to sample from, including the first `count` with a non-null value."""
        return self.retained()

    def label(self, batch_id: int) -> str | None:
        """Return the batch's label, such as a date, if the feed has logical batch boundaries."""
        return None

    def batch_done(self, batch_id: int) -> None:
        """Hook called after a batch is processed, before the stream polls for more messages."""

    def run(self, writer: DataStreamWriter) -> None:
        """Start a streaming query on this feed and wait for it to terminate."""
        trigger = (
            {"processingTime": self.follow} if self.follow else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _fixed_start(self, checkpoint: str, start: Start) -> Offsets:
        """Resolve `start` to offsets on the first run and persist them for reuse on restarts."""
        offsets_file = Location(self.spark, checkpoint) / "start.json"
        if not offsets_file.exists():
            if start == LATEST:
                start = get_next_offsets(self.retained())
            save_offsets(offsets_file, {} if start == EARLIEST else start)
        return load_offsets(offsets_file)


class FolderFeed(Feed):
    """Reads messages from a Parquet directory. `options` are passed to Spark's file source."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, object] | None = None,
        follow: str | None = None,
        schema: StructType = MESSAGE_SCHEMA,
    ):
        super().__init__(spark, follow)
        self.path = path
        self.schema = schema
        self.options = dict(options or {})

    def retained(self) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .options(**self.options)
            .parquet(self.path)
        )

    def stream(self, checkpoint: str, start: Start = EARLIEST) -> DataFrame:
        if start != EARLIEST and TOPIC in self.schema.names:
            raise ValueError(
                "a folder of several topics can only be read from the earliest"
            )
        reader = self.spark.readStream.schema(self.schema).options(**self.options)
        return reader.parquet(self.path).filter(
            at_or_after(self._fixed_start(checkpoint, start))
        )


class MergedFeed(Feed):
    """Unions several per-topic feeds, adding a `topic` column to identify the source."""

    def __init__(
        self, spark: SparkSession, feeds: Mapping[str, Feed], follow: str | None = None
    ):
        super().__init__(spark, follow)
        self.feeds = dict(feeds)

    def retained(self) -> DataFrame:
        return self._merged(feed.retained() for feed in self.feeds.values())

    def stream(self, checkpoint: str, start: Start = EARLIEST) -> DataFrame:
        if not isinstance(start, str):
            raise ValueError("starting offsets apply to a single topic")
        return self._merged(
            feed.stream(f"{checkpoint}/topics/{name}", start)
            for name, feed in self.feeds.items()
        )

    def _merged(self, topic_dfs: Iterable[DataFrame]) -> DataFrame:
        named_dfs = zip(self.feeds, topic_dfs)
        return union_all(
            df.select(F.lit(name).alias(TOPIC), "*") for name, df in named_dfs
        )


class KafkaFeed(Feed):
    """Reads Kafka topics using Spark's Kafka connector, which must be on the classpath.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger` or `minPartitions`.
    """

    repeats = RedeliveryScope.NEVER

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topics: Sequence[str],
        options: Mapping[str, object] | None = None,
        follow: str | None = None,
    ):
        super().__init__(spark, follow)
        self.topics = list(topics)
        self.options = {
            "kafka.bootstrap.servers": servers,
            "subscribe": ",".join(topics),
            **(options or {}),
        }

    def retained(self) -> DataFrame:
        return self._load(self.spark.read)

    def opening(self, count: int) -> DataFrame:
        """Read a sample bounded by `endingOffsets`, since the connector has no filter pushdown."""
        ranges = self.offset_ranges()
        span = count + _SAMPLE_OFFSETS
        non_empty_ranges = [
            r for partitions in ranges.values() for r in partitions.values() if r
        ]
        while True:
            limit = min((r.start for r in non_empty_ranges), default=0) + span
            end_offsets = {
                topic: {
                    partition: _clamp_offset(r, limit)
                    for partition, r in partitions.items()
                }
                for topic, partitions in ranges.items()
            }
            messages = self._load(
                self.spark.read, endingOffsets=json.dumps(end_offsets)
            )
            exhausted = all(r.stop <= limit for r in non_empty_ranges)
            if exhausted or messages.filter(F.col(VALUE).isNotNull()).count() >= count:
                return messages
            span *= _SAMPLE_GROWTH

    def stream(self, checkpoint: str, start: Start = EARLIEST) -> DataFrame:
        # The connector persists its initial offsets in the checkpoint itself.
        if isinstance(start, str):
            return self._load(self.spark.readStream, startingOffsets=start)
        if len(self.topics) > 1:
            raise ValueError("starting offsets apply to a single topic")
        # The connector needs a starting offset within the retained range for every partition. The
        # filter handles requested offsets that are beyond a partition's current end.
        (topic,), offsets = self.topics, self._fixed_start(checkpoint, start)
        partitions = self.offset_ranges()[topic].items()
        seek_offsets = {
            p: _clamp_offset(r, offsets.get(p, r.start)) for p, r in partitions
        }
        messages = self._load(
            self.spark.readStream, startingOffsets=json.dumps({topic: seek_offsets})
        )
        return messages.filter(at_or_after(offsets))

    def offset_ranges(self) -> dict[str, dict[int, range]]:
        """Fetch each topic partition's retained offset range using the connector's Kafka client."""
        kafka = self.spark._jvm.org.apache.kafka
        consumer_config = {
            name.removeprefix("kafka."): str(value)
            for name, value in self.options.items()
            if name.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            consumer_config, deserializer, deserializer
        )
        try:
            ranges = {}
            for topic in self.topics:
                partition_ids = [
                    info.partition() for info in consumer.partitionsFor(topic)
                ]
                partitions = [
                    kafka.common.TopicPartition(topic, p) for p in partition_ids
                ]
                starts = consumer.beginningOffsets(partitions)
                ends = consumer.endOffsets(partitions)
                ranges[topic] = {
                    p.partition(): range(starts[p], ends[p]) for p in partitions
                }
            return ranges
        finally:
            consumer.close()

    def _load(
        self, reader: DataFrameReader | DataStreamReader, **offset_options: str
    ) -> DataFrame:
        return self.as_messages(
            reader.format("kafka").options(**offset_options | self.options).load()
        )

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Map Kafka records to the message schema shared by all feeds."""
        return records.select(
            *([F.col("topic").alias(TOPIC)] if len(self.topics) > 1 else []),
            F.col("offset").alias(OFFSET),
            F.col("partition").alias(PARTITION),
            utc_time(F.col("timestamp")).alias(ARRIVAL_TS),
            F.col("key").alias(MESSAGE_KEY),
            F.col("value").alias(VALUE),
        )


def _clamp_offset(retained_range: range, offset: int) -> int:
    return max(retained_range.start, min(retained_range.stop, offset))
