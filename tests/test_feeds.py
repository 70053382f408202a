import json
import os
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest

from rowrelay.model import MESSAGE_SCHEMA, OFFSET
from rowrelay.operators.parsing import message_text
from rowrelay.sources.feeds import EARLIEST, LATEST, FolderFeed, KafkaFeed
from rowrelay.sources.replay import UnorderedFeed, replay_by_day, replay_by_offset
from rowrelay.streaming.console import show_and_store, show_batch
from rowrelay.streaming.routing import land_as_text, parse_landed_messages
from rowrelay.streaming.stream import subscribe
from tests.support import make_feed, make_df, make_message, rows, write_parquet_file

KAFKA_RECORD_SCHEMA = """key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp"""


def delivered(feed, checkpoint, start=EARLIEST, **options) -> list[tuple]:
    """Run a subscriber once and return the label and sorted offsets of each batch it receives."""
    batches = []

    def record_batch(batch) -> None:
        batches.append(
            (batch.label, sorted(row[OFFSET] for row in batch.rows.collect()))
        )

    subscribe(feed, str(checkpoint), start).for_each_batch(record_batch, **options)
    return batches


def offsets(batches: list[tuple]) -> list[int]:
    return sorted(offset for _, batch in batches for offset in batch)


@pytest.mark.parametrize(
    ("start", "first_run", "second_run"),
    [
        (EARLIEST, [10, 20, 30], [1, 15, 21]),
        (LATEST, [], [1, 21]),
        ({0: 20, 9: 5}, [20, 30], [1, 21]),
    ],
)
def test_starting_offsets_are_fixed_by_first_run(
    spark, tmp_path, start, first_run, second_run
):
    topic = tmp_path / "topic"
    checkpoint = tmp_path / "checkpoint"
    feed = FolderFeed(spark, str(topic))
    write_parquet_file(
        topic / "old.parquet",
        [make_message(10, {}), make_message(20, {}), make_message(30, {}, 1)],
    )
    assert offsets(delivered(feed, checkpoint, start)) == first_run
    write_parquet_file(
        topic / "new.parquet",
        [make_message(15, {}), make_message(21, {}), make_message(1, {}, 2)],
    )
    assert offsets(delivered(feed, checkpoint, LATEST)) == second_run
    assert delivered(feed, checkpoint, EARLIEST) == []


def test_folder_feed_is_deduplicated_across_batches(spark, tmp_path):
    feed = FolderFeed(spark, str(tmp_path / "topic"))
    for name, input_offsets, expected in (("a", [1, 1, 2], [1, 2]), ("b", [2, 3], [3])):
        write_parquet_file(
            tmp_path / "topic" / f"{name}.parquet",
            [make_message(n, {}) for n in input_offsets],
        )
        assert (
            offsets(delivered(feed, tmp_path / "checkpoint", once_per_position=True))
            == expected
        )


def test_replay_by_offset_preserves_order_and_keeps_duplicates_in_same_batch(
    spark, tmp_path
):
    input_offsets = [*range(30), 9, 10, 19, 20, -5, 2**62]
    feed = replay_by_offset(
        make_df(spark, [make_message(n, {}) for n in input_offsets]), f"{tmp_path}/feed"
    )
    batches = [batch for _, batch in delivered(feed, tmp_path)]
    assert len(batches) == 3 and sum(batches, []) == sorted(input_offsets)
    assert batches[0][-1] < batches[1][0] and batches[1][-1] < batches[2][0]


def test_replay_by_day_can_emit_batches_for_empty_days(spark, tmp_path):
    messages = [
        make_message(3, {}, day=0),
        make_message(2, {}, day=0.999),
        make_message(1, {}, day=2),
    ]
    feed = replay_by_day(make_df(spark, messages), f"{tmp_path}/feed", empty_days=True)
    batches = delivered(feed, tmp_path)
    assert batches == [("2025-03-03", [2, 3]), ("2025-03-04", []), ("2025-03-05", [1])]


def test_single_file_topic_is_split_into_batches_and_source_is_preserved(
    spark, tmp_path
):
    topic = tmp_path / "topic.parquet"
    write_parquet_file(topic, [make_message(n, {}) for n in range(10)])
    feed = UnorderedFeed(spark, str(topic), f"{tmp_path}/feed")
    batches = delivered(feed, tmp_path / "checkpoint")
    assert (len(batches), offsets(batches)) == (3, list(range(10)))
    assert topic.exists()


def test_multi_file_topic_is_streamed_in_place_regardless_of_file_age(spark, tmp_path):
    topic, num_files = tmp_path / "topic", 6
    for index in range(num_files):
        write_parquet_file(topic / f"{index}.parquet", [make_message(index, {})])
        os.utime(topic / f"{index}.parquet", (0, 30 * 86_400 * (index + 1)))
    feed = UnorderedFeed(spark, str(topic), f"{tmp_path}/feed")
    batches = delivered(feed, tmp_path / "checkpoint")
    assert (feed.path, len(batches), offsets(batches)) == (
        str(topic),
        3,
        list(range(num_files)),
    )
    assert len(list(topic.iterdir())) == num_files


@pytest.mark.parametrize("files", [1, 6])
def test_restart_reads_only_new_files_regardless_of_initial_file_count(
    spark, tmp_path, files
):
    def consume_offsets() -> list[int]:
        feed = UnorderedFeed(spark, f"{tmp_path}/topic", f"{tmp_path}/feed")
        return offsets(delivered(feed, tmp_path / "checkpoint"))

    for index in range(files):
        messages = [make_message(n, {}) for n in range(index, 6, files)]
        write_parquet_file(tmp_path / "topic" / f"{index}.parquet", messages)
    assert consume_offsets() == [0, 1, 2, 3, 4, 5]
    for index in (6, 7):
        write_parquet_file(
            tmp_path / "topic" / f"{index}.parquet", [make_message(index, {})]
        )
    assert consume_offsets() == [6, 7]


def test_seen_positions_are_stored_as_bitmasks(spark, tmp_path):
    write_parquet_file(
        tmp_path / "topic" / "a.parquet", [make_message(n, {}) for n in range(-64, 129)]
    )
    feed = FolderFeed(spark, f"{tmp_path}/topic")
    delivered(feed, tmp_path / "checkpoint", once_per_position=True)
    seen_df = spark.read.parquet(f"{tmp_path}/checkpoint/seen/data").select(
        "_word", "_mask"
    )
    assert rows(seen_df) == [(-1, -1), (0, -1), (1, -1), (2, 1)]


def test_kafka_records_are_converted_to_messages_with_utc_timestamps(spark):
    sent_at = datetime(2025, 3, 9, 2, 30)
    records_df = make_df(
        spark,
        [(b"k", b"v", "a", 3, 40, sent_at.replace(tzinfo=UTC))],
        KAFKA_RECORD_SCHEMA,
    )
    single_topic_df = KafkaFeed(spark, "broker.example:9092", ["a"]).as_messages(
        records_df
    )
    multi_topic_df = KafkaFeed(spark, "broker.example:9092", ["a", "b"]).as_messages(
        records_df
    )
    assert (single_topic_df.schema, rows(single_topic_df)) == (
        MESSAGE_SCHEMA,
        [(40, 3, sent_at, b"k", b"v")],
    )
    assert rows(multi_topic_df) == [("a", 40, 3, sent_at, b"k", b"v")]


@pytest.fixture
def kafka(spark, monkeypatch) -> tuple[KafkaFeed, list[dict]]:
    """Return a feed on a mock broker with three records, and the captured connector options."""
    requests, reader = [], Mock()
    records_df = make_df(
        spark, [(None, b"{}", "a", 0, n, None) for n in range(3)], KAFKA_RECORD_SCHEMA
    )

    def capture_options(**options):
        reader.format.assert_called_with("kafka")
        requests.append(options)
        return Mock(load=lambda: records_df)

    reader.format.return_value.options = capture_options
    for entry_point in ("read", "readStream"):
        monkeypatch.setattr(type(spark), entry_point, reader)
    feed = KafkaFeed(spark, "broker.example:9092", ["a"], {"maxOffsetsPerTrigger": 5})
    retained_offsets = {
        0: range(10**9),
        1: range(50, 60),
        2: range(7000, 10**6),
        3: range(5, 9),
    }
    monkeypatch.setattr(feed, "offset_ranges", lambda: {"a": retained_offsets})
    return feed, requests


def test_kafka_stream_subscribes_to_topic_with_starting_offsets(kafka, tmp_path):
    feed, requests = kafka
    assert feed.stream(f"{tmp_path}/latest", LATEST).count() == 3
    assert feed.stream(f"{tmp_path}/given", {0: 2, 1: 99, 2: 1, 8: 4}).count() == 1
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a",
    }
    common_options |= {"maxOffsetsPerTrigger": 5}
    clamped_offsets = '{"a": {"0": 2, "1": 60, "2": 7000, "3": 5}}'
    assert requests == [
        common_options | {"startingOffsets": start}
        for start in (LATEST, clamped_offsets)
    ]


def test_kafka_sample_extends_ending_offsets_only_as_needed(kafka):
    feed, requests = kafka
    feed.opening(3)
    (request,) = requests
    assert request["endingOffsets"] == '{"a": {"0": 1003, "1": 60, "2": 7000, "3": 9}}'
    feed.opening(4)
    ending_offsets = [
        json.loads(request["endingOffsets"])["a"]["0"] for request in requests[1:]
    ]
    assert ending_offsets[:2] == [1004, 16_064] and ending_offsets[-1] == 10**9


def test_messages_round_trip_through_landed_text(spark, tmp_path):
    values = [None, b"", b" two\nlines\r\n", "Zoë   😀".encode(), b'{"a": "\\n"}']
    messages = [
        make_message(n, value, day=n / 3 + 1e-11, key=value)
        for n, value in enumerate(values)
    ]
    feed = make_feed(spark, messages[:2] * 2, messages[2:])
    landed = land_as_text(
        subscribe(feed, f"{tmp_path}/checkpoint"), f"{tmp_path}/landed"
    )
    assert rows(parse_landed_messages(landed.read())) == messages
    partition_dirs = sorted(
        path.name for path in (tmp_path / "landed" / "data").glob("arrival_day=*")
    )
    assert partition_dirs == ["arrival_day=2025-03-03", "arrival_day=2025-03-04"]


def test_console_prints_each_batch_without_truncating_values(spark, tmp_path, capsys):
    long_value = "x" * 5000
    feed = make_feed(
        spark, [make_message(0, long_value.encode())], [make_message(1, b"y")] * 50
    )
    text_stream = subscribe(feed, f"{tmp_path}/checkpoint").select(
        message_text().alias("text")
    )
    transcript = show_and_store(text_stream, f"{tmp_path}/transcript")
    output = capsys.readouterr().out
    assert long_value in output and "Batch 0" in output and "Batch 1" in output
    assert (output.count('{"text":"y"}'), transcript.read().count()) == (50, 51)


def test_preview_reports_omitted_row_count(spark, tmp_path, capsys):
    stream = subscribe(
        make_feed(spark, [make_message(7, {})] * 50), str(tmp_path)
    ).select(OFFSET)
    stream.for_each_batch(lambda batch: show_batch(batch, preview=2))
    expected_lines = [
        "Batch 0",
        '{"msg_offset":7}',
        '{"msg_offset":7}',
        "(48 more rows not shown)",
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
