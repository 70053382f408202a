"""Round-trip and idempotency tests for jobs, plus tests for table jobs that have no reference SQL."""

import pytest

from rowrelay.functions.rows import is_deleted
from rowrelay.operators.changes import DeleteRule, apply_delete_rule, target_schema
from rowrelay.operators.maintenance import (
    compact_messages,
    erase_deleted,
    build_snapshot_messages,
)
from rowrelay.plans import quality, tables
from rowrelay.plans.inputs import (
    BUSINESS_COLUMNS,
    CUSTOMER_ROW_SCHEMA,
    KEY,
    REPLICA,
    WRAPPED,
    JobWorkspace,
    read_archive,
    read_extract,
)
from rowrelay.plans.replication import live_changes, replicate_with_metadata
from rowrelay.scratch import write_table
from rowrelay.sources.feeds import FolderFeed
from rowrelay.sources.tables import read_table, read_topic
from rowrelay.streaming.replication import Replicator
from rowrelay.streaming.stream import subscribe
from tests.odd_tables import EdgeCaseTables, write_tables
from tests.support import to_multiset, rows


@pytest.fixture(scope="module")
def odd() -> dict[str, list]:
    return EdgeCaseTables(seed=3).tables()


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, odd) -> str:
    directory = tmp_path_factory.mktemp("odd")
    write_tables(directory, odd)
    return str(directory)


def test_recreated_table_contains_only_second_load(spark, data_dir, odd):
    actual = rows(tables.create_keyed_table(spark, data_dir))
    extract_rows = sorted(set(odd["customer_extract"]))
    assert [row[:-1] for row in actual] == [
        (*row, "r", "false") for row in extract_rows
    ]
    assert {row[-1] for row in actual} == {0, 1, 2}


def test_rebucketed_table_contains_extract_upserted_into_replica(spark, data_dir, odd):
    expected = {
        row[0]: row[:6] for row in odd["customer_replica"] + odd["customer_extract"]
    }
    actual = rows(tables.rebucket_keyed_table(spark, data_dir))
    assert [row[:-1] for row in actual] == sorted(expected.values())
    assert 3 <= max(row[-1] for row in actual) < 16


def test_readers_see_latest_retained_versions(spark, data_dir):
    version_stats = rows(tables.read_during_upserts(spark, data_dir, keep_versions=2))
    final_df = replicate_with_metadata(spark, data_dir)
    assert [version for version, *_ in version_stats] == [2, 3]
    assert version_stats[-1][1:3] == (
        final_df.count(),
        final_df.filter(~is_deleted()).count(),
    )


def test_replicating_snapshot_messages_reproduces_extract(spark, data_dir):
    workspace = JobWorkspace(spark)
    extract_df = (
        read_extract(spark, data_dir)
        .filter(f"{KEY} >= 0")
        .toDF(*CUSTOMER_ROW_SCHEMA.names)
    )
    write_table(
        build_snapshot_messages(extract_df, "ID", "CUSTOMERS", 0, partitions=4),
        workspace.path("topic"),
    )
    feed = FolderFeed(spark, workspace.path("topic"))
    changes = subscribe(feed, workspace.checkpoint).transform(live_changes)
    table = workspace.empty_table(target_schema(changes.rows), ["ID"])
    Replicator(table, workspace.batch_log()).run(changes)
    assert rows(table.read()) == rows(extract_df)


def test_applying_diff_to_replica_reproduces_extract(spark, data_dir, odd):
    active_df = (
        read_table(spark, data_dir, REPLICA)
        .filter(~is_deleted())
        .select(KEY, *BUSINESS_COLUMNS)
    )
    table = JobWorkspace(spark).loaded_table(active_df)
    changes_df = quality.diff_extract_to_changes(spark, data_dir)
    table.upsert(apply_delete_rule(changes_df, DeleteRule.REMOVE))
    assert rows(table.read()) == sorted(set(odd["customer_extract"]))


def test_topic_compaction_is_idempotent(spark, data_dir, odd):
    compacted_df = compact_messages(read_topic(spark, data_dir, WRAPPED))
    retained_rows = rows(compacted_df.drop("superseded"))
    assert set(retained_rows) < set(odd[WRAPPED])
    assert rows(compact_messages(compacted_df)) == [(*row, 0) for row in retained_rows]


def test_archive_erasure_is_idempotent(spark, data_dir):
    erased_df = erase_deleted(read_archive(spark, data_dir), [KEY], ["email"])
    rerun_df = erase_deleted(erased_df, [KEY], ["email"])
    assert to_multiset(erased_df.columns, erased_df.collect()) == to_multiset(
        rerun_df.columns, rerun_df.collect()
    )
    assert rows(erased_df.filter("erased").select("email").distinct()) == [(None,)]
