import random
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowrelay.files import Location
from rowrelay.model import POSITION_COLUMNS
from rowrelay.operators.schema_guard import SchemaMismatch
from rowrelay.sinks import keyed_table
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.sinks.target import Layout, NullKeyError
from tests.support import configured, make_df, rows

ROW_SCHEMA = "id bigint, email string"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, msg_offset bigint, msg_partition int, _remove boolean"
LAYOUT = Layout(
    StructType().add("id", "long").add("email", "string"), ["id"], buckets=3
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable.create(
        spark, str(tmp_path), LAYOUT, make_df(spark, [(1, "a"), (2, "b")], ROW_SCHEMA)
    )


def test_empty_table_can_be_opened_by_path(spark, tmp_path):
    KeyedTable.create(spark, str(tmp_path), LAYOUT)
    reopened = KeyedTable(spark, str(tmp_path))
    layout = reopened.layout()
    assert (layout.keys, layout.hash_columns, layout.buckets) == (["id"], ["id"], 3)
    assert not layout.schema["id"].nullable
    assert reopened.read().dtypes == [("id", "bigint"), ("email", "string")]
    assert rows(reopened.read()) == []


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path)).read()


def test_create_overwrites_existing_table(spark, table):
    KeyedTable.create(spark, table.path, LAYOUT)
    assert rows(table.read()) == []


def test_upsert_replaces_matched_rows_and_preserves_others(spark, table):
    table.upsert(make_df(spark, [(2, None), (3, "c"), (3, "c")], ROW_SCHEMA))
    assert rows(table.read()) == [(1, "a"), (2, None), (3, "c")]


def test_rejected_failed_or_empty_write_leaves_table_unchanged(spark, table):
    initial_version = table.snapshot().number
    with pytest.raises(NullKeyError):
        table.upsert(make_df(spark, [(1, "new"), (None, "x")], ROW_SCHEMA))
    with pytest.raises(SchemaMismatch):
        table.upsert(make_df(spark, [(1, "new")], "id int, email string"))
    with pytest.raises(PySparkException, match="task failed"):
        failing_expr = "if(id < 8, 'x', raise_error('task failed')) AS email"
        table.merge(spark.range(9).selectExpr("id", failing_expr))
    assert table.upsert(make_df(spark, [], ROW_SCHEMA)) is None
    assert (table.snapshot().number, rows(table.read())) == (
        initial_version,
        [(1, "a"), (2, "b")],
    )


@pytest.mark.parametrize(
    "order_by", [(), POSITION_COLUMNS], ids=["by_write", "by_position"]
)
def test_random_upserts_and_deletes_match_reference_dict(spark, tmp_path, order_by):
    rng = random.Random(0)
    expected = {key: (-1, "start") for key in range(200)}
    initial_df = make_df(spark, [(key, "start") for key in expected], ROW_SCHEMA)
    table = KeyedTable.create(
        spark, str(tmp_path), replace(LAYOUT, order_by=order_by), initial_df
    )
    for step, offset in enumerate(rng.sample(range(8), 8)):
        keys = rng.sample(range(195, 205), 5)
        emails = {key: rng.choice([None, f"v{step}"]) for key in keys}
        table.upsert(
            make_df(
                spark,
                [(k, e, offset, 0, not e) for k, e in emails.items()],
                CHANGE_SCHEMA,
            )
        )
        for key, email in emails.items():
            if not order_by or offset > expected.get(key, (-1,))[0]:
                expected[key] = offset, email
        if step == 4:
            table.compact()
        assert dict(table.read().collect()) == {
            k: e for k, (_, e) in expected.items() if e
        }


def test_auto_compacts_when_deltas_exceed_count_threshold_and_base_size(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MANY_DELTAS", 2)
    part_sizes = []
    for key in range(3, 7):
        part_sizes.append(
            [
                part.rows
                for part in table.upsert(make_df(spark, [(key, "x")], ROW_SCHEMA)).parts
            ]
        )
    assert part_sizes == [[2, 1], [2, 1, 1], [2, 1, 1, 1], [5, 1]]
    assert rows(table.read()) == [
        (1, "a"),
        (2, "b"),
        (3, "x"),
        (4, "x"),
        (5, "x"),
        (6, "x"),
    ]


def test_read_scans_base_once_and_shuffles_only_deltas(spark, table, capsys):
    for key in (2, 3):
        table.upsert(make_df(spark, [(key, "x")], ROW_SCHEMA))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.read().explain()
    plan = capsys.readouterr().out
    operators = re.findall("Exchange|FileScan|Bucketed: true", plan)
    assert operators == ["FileScan", "Bucketed: true", "Exchange", "FileScan"]
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("rowrelay")
    ]


def test_row_count_updates_incrementally_without_full_scan(spark, table, monkeypatch):
    assert table.row_count() == 2
    monkeypatch.delattr(keyed_table.Snapshot, "read")
    changes = [(1, "", 0, 0, True), (2, "x", 0, 0, False), (7, "", 0, 0, True)]
    table.upsert(
        make_df(
            spark,
            [*changes, (3, "c", 0, 0, False), (4, "d", 0, 0, False)],
            CHANGE_SCHEMA,
        )
    )
    assert [table.row_count(), table.row_count()] == [3, 3]


def test_supports_column_named_bucket(spark, tmp_path):
    initial_df = make_df(spark, [(1, "red")], "id bigint, bucket string")
    table = KeyedTable.create(
        spark, str(tmp_path), Layout(initial_df.schema, ["id"], buckets=2), initial_df
    )
    table.upsert(make_df(spark, [(2, "blue")], initial_df.schema))
    assert rows(table.read()) == [(1, "red"), (2, "blue")]


def test_reader_sees_consistent_snapshot_during_upsert_and_cleanup(spark, table):
    reader = KeyedTable(spark, table.path)
    removed_count = 0
    for old_emails, email in (("ab", "x"), ("xx", "y"), ("yy", "z")):
        snapshot_df = reader.read()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(rows, snapshot_df)
            table.upsert(make_df(spark, [(1, email), (2, email)], ROW_SCHEMA))
            table.compact()
            removed_count += table.clean_up(keep_versions=3)
        assert (
            future.result()
            == rows(snapshot_df)
            == [(1, old_emails[0]), (2, old_emails[1])]
        )
    assert removed_count > 0


def test_upsert_with_same_token_is_idempotent_and_reports_same_changes(spark, table):
    changes = [(1, "a", False), (2, None, True), (3, "c", None), (4, "", True)]
    batch = [(key, email, 0, 0, removed) for key, email, removed in changes]
    first = table.upsert(make_df(spark, batch, CHANGE_SCHEMA), token="t")
    table.compact()
    retry = KeyedTable(spark, table.path).upsert(
        make_df(spark, batch, CHANGE_SCHEMA), token="t"
    )
    assert retry.number == first.number
    assert rows(retry.changes()) == [(2, (2, "b"), None), (3, None, (3, "c"))]


def test_rebucket_redistributes_rows_and_later_upserts_use_new_buckets(spark, tmp_path):
    initial_df = spark.range(2000).selectExpr("id", "'old' AS email")
    table = KeyedTable.create(spark, str(tmp_path), LAYOUT, initial_df)
    table.rebucket(20)
    assignments = rows(table.read(with_bucket=True).drop("email"))
    table.upsert(initial_df.withColumn("email", F.lit("new")))
    assert rows(table.read(with_bucket=True)) == [
        (key, "new", bucket) for key, bucket in assignments
    ]
    bucket_sizes = dict(
        table.read(with_bucket=True).groupBy("bucket").count().collect()
    )
    assert sorted(bucket_sizes) == list(range(20)) and max(bucket_sizes.values()) < 200
    latest_part_dir = tmp_path / "data" / table.snapshot().parts[-1].folder
    assert len(list(latest_part_dir.glob("_bucket=*/*.parquet"))) == 20


def test_failed_rebucket_commit_leaves_table_unchanged(spark, table, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(Location, "move_to", fail)
    with pytest.raises(OSError, match="disk full"):
        table.rebucket(16)
    reopened = KeyedTable(spark, table.path)
    assert (reopened.layout().buckets, rows(reopened.read())) == (
        3,
        [(1, "a"), (2, "b")],
    )


def test_delete_where_returns_count_and_keeps_rows_with_null_predicate(spark, table):
    table.upsert(make_df(spark, [(3, None), (1, "b")], ROW_SCHEMA))
    assert [table.delete_where(F.col("email") == "b") for _ in range(2)] == [2, 0]
    assert rows(table.read()) == [(3, None)]


def test_added_columns_are_null_for_existing_rows(spark, table):
    table.add_columns([StructField("tier", LongType())])
    table.upsert(make_df(spark, [(2, "b", 5)], f"{ROW_SCHEMA}, tier bigint"))
    assert rows(table.read()) == [(1, "a", None), (2, "b", 5)]


def test_lookup_by_partial_key_returns_all_matches(spark, tmp_path, small_tasks):
    initial_df = spark.range(300).selectExpr(
        "if(id < 200, 1L, id) AS sku", "id AS site"
    )
    layout = Layout(initial_df.schema, ["sku", "site"], buckets=4, hash_columns=["sku"])
    snapshot = KeyedTable.create(spark, str(tmp_path), layout, initial_df).snapshot()
    matched_df = snapshot.lookup(make_df(spark, [(1,), (1,), (250,), (2,)], "sku int"))
    assert rows(matched_df) == [*((1, site) for site in range(200)), (250, 250)]


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    initial_df = spark.range(400).selectExpr("id", "'old' AS email")
    snapshot = KeyedTable.create(
        spark, str(tmp_path), replace(LAYOUT, buckets=20), initial_df
    ).snapshot()
    bucket = snapshot.read(with_bucket=True).filter("id = 7").first().bucket
    for file in tmp_path.glob("data/*/*.parquet"):
        if f"_{bucket:05d}." not in file.name:
            file.write_bytes(b"made unreadable for the test")
    assert rows(snapshot.lookup(make_df(spark, [(7,)], "id bigint"))) == [(7, "old")]


def test_cleanup_preserves_retained_versions_and_files_from_other_writers(
    spark, table, tmp_path
):
    unrelated_file = tmp_path / "data" / "notes.txt"
    unrelated_file.write_text("not ours")
    first_snapshot = table.snapshot()
    writer = KeyedTable(spark, table.path)
    writer.upsert(make_df(spark, [(1, "x")], ROW_SCHEMA))
    second_snapshot = table.snapshot()
    writer.compact()
    assert writer.clean_up(keep_versions=2) == 0
    assert rows(second_snapshot.read()) == [(1, "x"), (2, "b")]
    assert writer.clean_up(keep_versions=1) == 1
    assert rows(table.read()) == [(1, "x"), (2, "b")]
    assert (
        rows(first_snapshot.read()) == [(1, "a"), (2, "b")] and unrelated_file.exists()
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"keys": []},
        {"keys": ["ID"]},
        {"hash_columns": ["email"]},
        {"order_by": ["age"]},
        {"buckets": 0},
    ],
)
def test_invalid_layout_is_rejected(wrong):
    with pytest.raises(ValueError):
        replace(LAYOUT, **wrong)
