"""Tests for how stateful streaming jobs handle late-arriving events."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rowrelay.functions.clock import DAY_MS
from rowrelay.model import OFFSET
from rowrelay.operators.changes import for_target
from rowrelay.plans.inputs import (
    CUSTOMER_EVENT_SCHEMA,
    KEY,
    JobWorkspace,
    customer_events,
)
from rowrelay.sinks.append_log import AppendLog
from rowrelay.streaming import (
    aggregates,
    comparison,
    deduplication,
    intervals,
    merging,
    routing,
)
from rowrelay.streaming.replication import Replicator
from rowrelay.streaming.stream import Stream, subscribe
from tests.support import make_feed, rows, wrapped


def make_event_stream(spark, *batches: list) -> Stream:
    feed = make_feed(spark, *batches)
    return subscribe(feed, JobWorkspace(spark).checkpoint).transform(customer_events)


def test_late_event_merges_two_sessions(spark, tmp_path):
    on_time = [wrapped(n, 1, ms=ms) for n, ms in enumerate([0, 10, 30, 41])]
    late = [wrapped(9, 1, ms=20)] * 2
    sessions = intervals.maintain_sessions(
        make_event_stream(spark, on_time, late), [KEY], 10, str(tmp_path)
    )
    assert rows(sessions.read()) == [(1, 0, 30, 4), (1, 41, 41, 1)]


def test_hot_key_sessions_span_slice_boundaries(spark, tmp_path, small_tasks):
    event_times = random.Random(0).choices(range(4000), k=900)
    expected = []
    for ms in sorted(event_times):
        if expected and ms - expected[-1][2] <= 10:
            expected[-1] = (1, expected[-1][1], ms, expected[-1][3] + 1)
        else:
            expected.append((1, ms, ms, 1))
    messages = [wrapped(n, 1, ms=ms) for n, ms in enumerate(event_times)]
    stream = make_event_stream(spark, messages[:450], messages[450:])
    assert (
        rows(intervals.maintain_sessions(stream, [KEY], 10, str(tmp_path)).read())
        == expected
    )


def test_late_event_splits_validity_interval_and_ends_at_stored_delete(spark, tmp_path):
    on_time = [wrapped(0, 1, "a", ms=0), wrapped(5, 1, ms=20, deleted="true")]
    late = [wrapped(6, 1, "b", ms=10), wrapped(4, 1, "loses the tie", ms=20)]
    stream = make_event_stream(spark, on_time, late)
    history_df = intervals.maintain_history(
        stream, [KEY], ["email"], str(tmp_path)
    ).read()
    non_deleted_df = history_df.filter("NOT deleted").select(
        "valid_from_ms", "valid_to_ms", "email"
    )
    assert rows(non_deleted_df) == [(0, 10, "a"), (10, 20, "b")]


def test_deduplicates_redelivered_changes_with_old_or_null_timestamps(spark, tmp_path):
    first_batch = [
        wrapped(0, 1, None, ms=None),
        wrapped(1, 1, "a", ms=0),
        wrapped(2, 1, "z", ms=10**12),
    ]
    second_batch = [
        wrapped(3, 1, None, ms=None),
        wrapped(4, 1, "a", ms=0),
        wrapped(5, 1, "", ms=None),
    ]
    stream = make_event_stream(spark, first_batch, second_batch)
    log = deduplication.deduplicate_changes(stream, [KEY], ["email"], str(tmp_path))
    assert rows(log.read().select("email")) == [(None,), ("",), ("a",), ("z",)]


def test_watermark_uses_previous_batches_and_never_decreases(spark, tmp_path):
    event_times = [[100, 0], [90, 89, None], [89]]
    batches = [
        [wrapped(10 * b + n, 1, ms=ms) for n, ms in enumerate(event_times[b])]
        for b in range(3)
    ]
    stored_df = routing.divert_late_events(
        make_event_stream(spark, *batches), str(tmp_path), 10
    ).read()
    late_df = stored_df.filter("timeliness = 'late'").select(OFFSET, "watermark_ms")
    assert (rows(late_df), stored_df.count()) == ([(11, 90), (20, 90)], 6)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    first_batch = [
        wrapped(n, 1 if n < 300 else 2 if n < 470 else n) for n in range(3000)
    ]
    second_batch = [wrapped(n, 3 if n % 2 else n) for n in range(3000, 6000)]
    stream = make_event_stream(spark, first_batch, second_batch)
    report = aggregates.track_heavy_hitters(
        stream, KEY, str(tmp_path), share=0.05, error=0.02
    )
    assert dict(report.read().collect()) == pytest.approx(
        {1: 300, 3: 1500}, abs=0.02 * 6000
    )


def test_schema_evolution_adds_column_for_each_new_field(spark):
    workspace = JobWorkspace(spark)
    extra_fields = {f"C{n:04d}": n for n in range(1000)}
    stream = make_event_stream(
        spark, [wrapped(0, 1, TIER=1, tier=2)], [wrapped(1, 2, AGE=[3], **extra_fields)]
    )
    changes = stream.transform(merging.with_extra_members, CUSTOMER_EVENT_SCHEMA)
    changes = changes.transform(for_target, [KEY, merging.EXTRA])
    table = workspace.empty_table(changes.rows.select(KEY).schema)
    merging.replicate_with_schema_evolution(
        changes, Replicator(table, workspace.batch_log())
    )
    assert table.read().columns == [
        KEY,
        *(f"added_{name}" for name in ("TIER", "AGE", *extra_fields)),
    ]
    older_row, newer_row = rows(table.read())
    assert (older_row, newer_row) == (
        (1, "1", *[None] * 1001),
        (2, None, "[3]", *map(str, range(1000))),
    )
    unpivoted_df = merging.unpivot_added_columns(
        table.read().select(KEY, "added_TIER", "added_AGE"), [KEY]
    )
    assert rows(unpivoted_df) == [(1, "TIER", "1"), (2, "AGE", "[3]")]


def drop_resent(stream: Stream, path: str) -> int:
    return (
        deduplication.deduplicate_changes(stream, [KEY], ["email"], path).read().count()
    )


def match_feeds(stream: Stream, path: str) -> int:
    stream_with_topic = stream.select(
        "*", F.expr(f"if({OFFSET} < 30, 'a', 'b') AS topic")
    )
    matches = comparison.match_feeds(stream_with_topic, "a", [KEY], 1000, path)
    return matches.read().filter("n_matches > 0").count()


@pytest.mark.parametrize(("job", "result"), [(drop_resent, 31), (match_feeds, 1)])
def test_batch_with_very_late_event_reads_only_affected_day_partitions(
    spark, tmp_path, monkeypatch, job, result
):
    days_read = []
    original_finished = AppendLog._finished

    def spy_finished(log: AppendLog, paths: list[str]):
        stored_df = original_finished(log, paths)
        days_read.append(
            {int(re.search(r"day=(\d+)", file)[1]) for file in stored_df.inputFiles()}
        )
        return stored_df

    monkeypatch.setattr(AppendLog, "_finished", spy_finished)
    daily_events = [wrapped(day, 1, ms=day * DAY_MS) for day in range(30)]
    late = [wrapped(30, 1, ms=2 * DAY_MS), wrapped(31, 1, ms=29 * DAY_MS + 1)]
    assert job(make_event_stream(spark, daily_events, late), str(tmp_path)) == result
    assert days_read[1] == {2, 29}
