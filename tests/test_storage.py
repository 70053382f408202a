"""Tests for scratch storage, journals and append-only logs."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, UnsupportedOperationException
from pyspark.sql import functions as F

from rowrelay.files import Journal, Location
from rowrelay.scratch import (
    SHARED_FOLDER_SETTING,
    Scratch,
    get_shared_folder,
    write_table,
)
from rowrelay.sinks.append_log import AppendLog
from rowrelay.sinks.external import CatalogTarget
from tests.support import rows


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    initial_entries = set(os.listdir(shared_folder))
    with Scratch(spark) as scratch:
        materialized_df, count = scratch.keep_counted(spark.range(5))
        assert count == 5 and all(
            shared_folder in file for file in materialized_df.inputFiles()
        )
    assert set(os.listdir(shared_folder)) == initial_entries


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "k8s://host.example"]
)
def test_cluster_never_falls_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_table_does_not_overwrite_existing_folder(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_merge_passes_analysis_but_is_unsupported_on_parquet(spark):
    spark.sql("CREATE TABLE default.plain (id BIGINT, `e mail` STRING) USING parquet")
    changes_df = spark.sql(
        "SELECT 1L AS id, 'a' AS `e mail`, 0L AS msg_offset, false AS _remove"
    )
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        CatalogTarget(spark, "default.plain", ["id"]).merge(changes_df)


def test_journal_finds_last_entry_and_rejects_conflicting_write(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    for number in range(11):
        assert Journal(folder).length() == number
        Journal(folder).append({"number": number})
    with pytest.raises(FileExistsError):
        Journal(folder).write(10, {"number": -1})
    assert Journal(folder).last() == {"number": 10}


def test_append_log_is_idempotent_on_batch_replay(spark, tmp_path):
    def open_log() -> AppendLog:
        return AppendLog(spark, str(tmp_path), spark.range(0).schema)

    assert rows(open_log().read()) == rows(open_log().last_batch()) == []
    for token, start in (("a", 0), ("b", 2), ("b", 90)):
        open_log().append(spark.range(start, start + 2), token, highest=F.max("id"))
    assert rows(open_log().read()) == [(0,), (1,), (2,), (3,)]
    assert rows(open_log().last_batch()) == [(2,), (3,)]
    assert (open_log().last_notes(), open_log().row_count()) == (
        {"rows": 2, "highest": 3},
        4,
    )
