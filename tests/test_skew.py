"""Tests for skew-aware operators: correctness against brute force, and partition balance."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rowrelay.operators.changes import count_messages
from rowrelay.operators.graph import connected_components, resolve_key_chains
from rowrelay.operators.matching import count_matches_within_tolerance
from rowrelay.operators.ordered import (
    TIE_BREAK,
    after,
    before,
    with_running,
    with_tie_break,
)
from rowrelay.operators.skew import HotKeys, salted_join
from tests.support import MONDAY, configured, make_df, rows

pytestmark = pytest.mark.usefixtures("small_tasks")

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def chooser():
    return random.Random(0)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split evenly between key 0, null keys and unique keys."""
    return spark.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k", "id"
    )


def largest_partition_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = make_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")], "k long, v string"
    )
    assert len(HotKeys.of(skewed, ["k"]).hashes) == 2
    assert rows(salted_join(skewed, lookup_df, ["k"], how)) == rows(
        skewed.join(lookup_df, "k", how)
    )


def test_salted_join_rejects_key_types_that_hash_differently(spark, skewed):
    with pytest.raises(TypeError):
        salted_join(skewed, make_df(spark, [(0,)], "k int"), ["k"])


def test_hot_keys_are_split_across_partitions(spark, skewed):
    lookup_df = skewed.groupBy("k").count()
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        assert largest_partition_share(skewed.join(lookup_df, "k", "left")) > 1 / 3
        assert (
            largest_partition_share(salted_join(skewed, lookup_df, ["k"], "left")) < 0.2
        )
        assert (
            largest_partition_share(
                with_running(skewed, ["k"], ["id"], total=before("sum", "id"))
            )
            < 0.2
        )


def test_tie_break_spreads_duplicate_rows_across_partitions(spark, skewed):
    duplicates_df = with_tie_break(skewed.selectExpr("k", "0 AS n"))
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        ordered_df = with_running(
            duplicates_df, ["k"], ["n", TIE_BREAK], earlier=before("nearest", "n")
        )
        assert largest_partition_share(ordered_df) < 0.2
        assert rows(ordered_df.filter("earlier IS NULL").select("k")) == rows(
            duplicates_df[["k"]].distinct()
        )


def test_running_aggregates_span_slice_boundaries(spark, chooser):
    agg_funcs = {
        "sum": sum,
        "min": min,
        "max": max,
        "nearest": lambda values: values[0],
    }
    values = [*range(99), *[None] * 900]
    data = [
        (chooser.choice([0, 0, 0, 1, None, n]), n, chooser.choice(values))
        for n in range(500)
    ]
    expected = []
    for key, position, value in data:
        key_rows = [(n, v) for k, n, v in data if k == key and v is not None]
        frames = [v for n, v in key_rows[::-1] if n < position], [
            v for n, v in key_rows if n > position
        ]
        aggregates = [
            agg_func(frame) if frame else None
            for frame in frames
            for agg_func in agg_funcs.values()
        ]
        expected.append((key, position, value, *aggregates))
    columns = {
        f"{direction.__name__}_{f}": direction(f, "v")
        for direction in (before, after)
        for f in agg_funcs
    }
    actual_df = with_running(
        make_df(spark, data, "k int, n int, v bigint"), ["k"], ["n"], **columns
    )
    assert sorted(map(tuple, actual_df.collect()), key=lambda row: row[1]) == expected


def test_count_messages_deduplicates_by_partition_and_offset(spark, chooser):
    offsets = [-(2**63), -65, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    data = [
        (chooser.choice(offsets), chooser.randrange(3), chooser.choice("ab"))
        for _ in range(80)
    ]
    messages_df = make_df(spark, data, "msg_offset bigint, msg_partition int, g string")
    expected = [
        (group, len({row for row in data if row[2] == group})) for group in "ab"
    ]
    assert rows(count_messages(messages_df, ["g"])) == expected


def test_match_counts_within_tolerance_equal_range_join(spark, chooser):
    def random_timestamp():
        return MONDAY + timedelta(
            seconds=chooser.randrange(9), microseconds=chooser.randrange(2)
        )

    data = [
        (n, 0, chooser.choice([0, 0, n % 40]), random_timestamp(), n % 3 == 0)
        for n in range(400)
    ]
    expected = []
    for offset, _, key, probe_ts, _ in (row for row in data if row[4]):
        candidates = [
            (n, abs(ts - probe_ts))
            for n, _, k, ts, is_probe in data
            if k == key and not is_probe
        ]
        matches = [n for n, distance in candidates if distance <= timedelta(seconds=1)]
        expected.append((offset, 0, key, len(matches), min(matches, default=None)))
    schema = "msg_offset bigint, msg_partition int, k int, msg_ts timestamp_ntz, probe boolean"
    assert (
        rows(
            count_matches_within_tolerance(
                make_df(spark, data, schema), F.col("probe"), ["k"], 1000
            )
        )
        == expected
    )


def test_connected_components_of_paths_stars_and_cycles(spark, chooser):
    path = list(range(100))
    star = list(range(100, 300))
    cycle = chooser.sample(range(-40, 0), 40)
    edges = [
        *zip(path, path[1:]),
        *((star[-1], leaf) for leaf in star),
        (500, 501),
        (501, 500),
    ]
    edges += zip(cycle, cycle[1:] + cycle[:1])
    labels_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    actual_df = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert rows(actual_df) == [(sorted(cycle),), (path,), (star,), ([500, 501],)]


def test_resolves_long_and_merging_key_chains(spark, chooser):
    key_changes = [(n, 1, 1000 + n, 0) for n in range(-100, 0)]
    key_changes += [(n, 0, *chooser.sample(range(4), 2)) for n in range(150)]
    expected = []
    for index, (offset, partition, old_id, new_id) in enumerate(key_changes):
        final_id, hops = new_id, 1
        for *_, later_old_id, later_new_id in key_changes[index + 1 :]:
            if later_old_id == final_id:
                final_id, hops = later_new_id, hops + 1
        expected.append((offset, partition, old_id, new_id, final_id, hops))
    schema = "msg_offset bigint, msg_partition int, old_id bigint, new_id bigint"
    assert rows(resolve_key_chains(make_df(spark, key_changes, schema))) == expected
