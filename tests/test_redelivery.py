"""Tests for the correctness and cost of deduplicating messages that a folder feed redelivers."""

import pytest

from rowrelay.model import POSITION_COLUMNS, TOPIC, VALUE
from rowrelay.operators.routes import UNROUTED, Route
from rowrelay.plans.inputs import CUSTOMER_EVENT_SCHEMA
from rowrelay.sinks.append_log import AppendLog
from rowrelay.sources.feeds import FolderFeed, MergedFeed
from rowrelay.streaming.routing import land_as_text, route_by_table
from rowrelay.streaming.stream import Batch, Stream, subscribe
from tests.support import (
    configured,
    make_feed,
    make_df,
    make_message,
    rows,
    wrapped,
    write_parquet_file,
)

ROUTES = {"customers": Route("CUSTOMERS", CUSTOMER_EVENT_SCHEMA)}


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends a file of test messages to a topic and subscribes to the topic."""
    topic_dir = tmp_path / "topic"

    def publish_and_subscribe(messages: list[tuple]) -> Stream:
        write_parquet_file(
            topic_dir / f"{len(list(topic_dir.glob('*')))}.parquet", messages
        )
        return subscribe(FolderFeed(spark, str(topic_dir)), f"{tmp_path}/checkpoint")

    return publish_and_subscribe


def messages_at_offsets(offsets) -> list[tuple]:
    return [make_message(offset, {}) for offset in offsets]


def collect_per_batch(
    stream: Stream, collect_fn=lambda df: rows(df.select(*POSITION_COLUMNS))
) -> list:
    results = []
    stream.for_each_batch(
        lambda batch: results.append(collect_fn(batch.rows)), once_per_position=True
    )
    return results


def test_batch_is_not_staged_to_files_and_joins_only_against_duplicates(
    spark, arrive, capsys
):
    def get_plan_and_stored_count(batch_df) -> tuple[str, int]:
        batch_df.explain()
        files = batch_df.inputFiles()
        return capsys.readouterr().out, (
            spark.read.parquet(*files).count() if files else 0
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        collect_per_batch(arrive(messages_at_offsets(range(0, 1_000_000, 100))))
        ((plan, stored_count),) = collect_per_batch(
            arrive(messages_at_offsets(range(1, 100))), get_plan_and_stored_count
        )
        assert "Join" not in plan and stored_count == 0
        ((plan, stored_count),) = collect_per_batch(
            arrive(messages_at_offsets(range(200, 301))), get_plan_and_stored_count
        )
        assert (
            "BroadcastHashJoin" in plan
            and "SortMergeJoin" not in plan
            and stored_count == 2
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_case_deduplication_is_independent_of_join_strategy(
    spark, arrive, tmp_path, broadcast_limit
):
    values = {
        -(2**63): None,
        -1: b"",
        0: b"a\nb",
        63: b"\xff",
        2**24: b"{",
        2**63 - 1: b"z",
    }
    edge_cases = [make_message(offset, value) for offset, value in values.items()]
    edge_cases += [
        make_message(None, b"no offset"),
        make_message(5, b"no partition", partition=None),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        for batch in (
            edge_cases * 2,
            [],
            [
                *edge_cases,
                make_message(62, b"new"),
                make_message(63, b"new", partition=1),
            ],
        ):
            landing_log = land_as_text(arrive(batch), f"{tmp_path}/landed")
    assert rows(landing_log.read().select(*POSITION_COLUMNS, "json_str")) == [
        (-(2**63), 0, None),
        (-1, 0, ""),
        (0, 0, "a\nb"),
        *[(5, None, "no partition")] * 2,
        (62, 0, "new"),
        (63, 0, "�"),
        (63, 1, "new"),
        (2**24, 0, "{"),
        (2**63 - 1, 0, "z"),
    ]


def test_failed_batch_replays_with_same_rows(arrive):
    def fail(batch: Batch) -> None:
        raise InterruptedError

    collect_per_batch(arrive(messages_at_offsets([1, 2])))
    stream = arrive(messages_at_offsets([2, 3]))
    with pytest.raises(InterruptedError):
        stream.for_each_batch(fail, once_per_position=True)
    assert collect_per_batch(stream) == [[(3, 0)]]
    assert collect_per_batch(arrive(messages_at_offsets([1, 2, 3, 4]))) == [[(4, 0)]]


def test_positions_logged_without_token_count_as_seen(spark, arrive, tmp_path):
    schema = "msg_partition int, _word bigint, stretch bigint, _mask bigint"
    bitmasks_df = make_df(spark, [(0, 0, 0, 0b110)], schema)
    AppendLog(
        spark, f"{tmp_path}/checkpoint/seen", bitmasks_df.schema, ["stretch"]
    ).append(bitmasks_df, "old")
    assert collect_per_batch(arrive(messages_at_offsets(range(4)))) == [
        [(0, 0), (3, 0)]
    ]


def test_small_batch_writes_one_file_and_leaves_session_config_unchanged(
    spark, arrive, tmp_path
):
    original_conf = spark.conf.getAll
    landing_log = land_as_text(
        arrive(messages_at_offsets(range(100))), f"{tmp_path}/landed"
    )
    assert len(landing_log.read().inputFiles()) == 1
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("from_folder", [True, False])
def test_all_routes_share_one_cached_batch(
    spark, arrive, tmp_path, monkeypatch, from_folder
):
    cached_ids, original_append = [], AppendLog.append

    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def append_spy(*args, **kwargs) -> None:
        original_append(*args, **kwargs)
        cached_ids.append(get_cached_rdd_ids() - initial_ids)

    def make_replay_stream(batch: list[tuple]) -> Stream:
        return subscribe(make_feed(spark, batch), f"{tmp_path}/checkpoint")

    initial_ids = get_cached_rdd_ids()
    monkeypatch.setattr(AppendLog, "append", append_spy)
    stream = (arrive if from_folder else make_replay_stream)(
        [wrapped(0, 1), make_message(1, b"{")]
    )
    route_by_table(stream, ROUTES, f"{tmp_path}/routes")
    assert len(cached_ids[0]) == 1 and cached_ids == [cached_ids[0]] * len(cached_ids)
    assert get_cached_rdd_ids() <= initial_ids


def test_edge_case_and_redelivered_messages_are_routed_once_per_topic(spark, tmp_path):
    edge_cases = [
        wrapped(0, 1, "a"),
        make_message(1, None),
        make_message(2, b"{"),
        make_message(None, b"no offset"),
    ]
    feed = MergedFeed(
        spark, {topic: FolderFeed(spark, f"{tmp_path}/{topic}") for topic in "ab"}
    )
    for file_index, topic_batches in enumerate(
        [(edge_cases * 2, []), ([*edge_cases, wrapped(3, 2)], edge_cases[:2])]
    ):
        for topic, messages in zip("ab", topic_batches):
            write_parquet_file(tmp_path / topic / f"{file_index}.parquet", messages)
        stream = subscribe(feed, f"{tmp_path}/checkpoint")
        logs = route_by_table(stream, ROUTES, f"{tmp_path}/routes")
    customers_df = logs["customers"].read().select(TOPIC, *POSITION_COLUMNS, "EMAIL")
    assert rows(customers_df) == [("a", 0, 0, "a"), ("a", 3, 0, None), ("b", 0, 0, "a")]
    unrouted_df = logs[UNROUTED].read().select(TOPIC, *POSITION_COLUMNS, VALUE)
    assert rows(unrouted_df) == [
        ("a", 1, 0, None),
        ("a", 2, 0, b"{"),
        ("b", 1, 0, None),
    ]
