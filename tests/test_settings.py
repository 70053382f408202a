"""Tests for config-driven replication through the library API and the CLI."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from rowrelay.cli import main
from rowrelay.plans.inputs import REPLICA_COLUMNS
from rowrelay.settings import ReplicationJob, SettingsError
from rowrelay.sinks.batch_log import BatchLog
from rowrelay.sinks.keyed_table import KeyedTable
from tests.support import (
    encode_variable_decimal,
    make_message,
    rows,
    write_parquet_file,
)

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


def make_stock_change(offset: int, sku, quantity, deleted="false") -> tuple:
    row = {
        "SKU": sku,
        "WAREHOUSE": "north",
        "QUANTITY": quantity,
        "UNIT_COST": encode_variable_decimal(-125, 2),
    }
    return make_message(offset, {"payload": row | {"__deleted": deleted}})


@pytest.fixture
def settings(tmp_path) -> dict:
    """Return the stock example settings with temporary paths and one source file of changes."""
    example = json.loads((EXAMPLES_DIR / "stock.json").read_text())
    example["source"]["path"] = f"{tmp_path}/topic"
    example["target"]["path"] = f"{tmp_path}/table"
    changes = [
        make_stock_change(0, 1, 10),
        make_stock_change(1, 2, 20),
        make_stock_change(2, None, 0),
    ]
    write_parquet_file(tmp_path / "topic" / "first.parquet", changes)
    return example | {"checkpoint": f"{tmp_path}/checkpoint"}


def test_customer_example_matches_replica_columns(spark):
    job = ReplicationJob(
        spark, json.loads((EXAMPLES_DIR / "customers.json").read_text())
    )
    assert job.layout.schema.names == REPLICA_COLUMNS


def test_second_run_resumes_from_checkpoint(spark, settings, tmp_path):
    assert ReplicationJob(spark, settings).run().read().count() == 2
    new_changes = [
        make_stock_change(3, 1, None, "true"),
        make_message(4, None),
        make_stock_change(5, 3, None),
    ]
    write_parquet_file(tmp_path / "topic" / "second.parquet", new_changes)
    table = ReplicationJob(spark, settings).run()
    cost = Decimal("-1.25")
    assert rows(table.read()) == [(2, "north", 20, cost), (3, "north", None, cost)]
    assert [part.rows for part in table.snapshot().parts] == [2, 2]
    log_df = BatchLog(spark, f"{tmp_path}/checkpoint/batch_log").read()
    assert rows(log_df.select("batch_id", "received", "keyless")) == [
        (0, 3, 1),
        (1, 3, 1),
    ]


def test_tombstone_does_not_fail_job_with_strict_keys(spark, settings, tmp_path):
    write_parquet_file(
        tmp_path / "topic" / "first.parquet",
        [make_stock_change(0, 1, 10), make_message(1, None)],
    )
    assert (
        ReplicationJob(spark, settings | {"on_keyless": "stop"}).run().read().count()
        == 1
    )


def test_inferred_schema_is_pinned_on_first_run(spark, settings, tmp_path):
    inference_settings = settings | {"schema": {"infer_from": 1}}
    ReplicationJob(spark, inference_settings).run()
    write_parquet_file(
        tmp_path / "topic" / "second.parquet", [make_stock_change(-1, 3, "many")]
    )
    assert rows(
        ReplicationJob(spark, inference_settings).run().read().drop("warehouse")
    ) == [
        (sku, quantity, Decimal("-1.25"))
        for sku, quantity in ((1, 10), (2, 20), (3, None))
    ]


def test_envelope_update_rekeys_row_when_composite_key_changes(
    spark, settings, tmp_path
):
    north, south = (
        {"SKU": 1, "WAREHOUSE": warehouse} for warehouse in ("north", "south")
    )
    payloads = [
        {"op": "c", "after": north},
        {"op": "u", "before": north, "after": south},
    ]
    envelopes = [
        make_message(10 + n, {"payload": payload}) for n, payload in enumerate(payloads)
    ]
    write_parquet_file(tmp_path / "topic" / "second.parquet", envelopes)
    table = ReplicationJob(spark, settings | {"shape": "envelope"}).run()
    assert rows(table.read()) == [(1, "south", None, None)]


def test_connector_receives_one_row_per_key_with_only_target_columns(
    spark, settings, tmp_path
):
    write_parquet_file(
        tmp_path / "topic" / "second.parquet", [make_stock_change(3, 1, 11)]
    )
    connector = {
        "type": "connector",
        "format": "parquet",
        "options": {"path": f"{tmp_path}/out"},
    }
    job = ReplicationJob(
        spark, settings | {"target": connector, "deletes": "skip_flagged"}
    )
    job.create_target()
    assert rows(job.run().read().drop("unit_cost")) == [
        (1, "north", 11),
        (2, "north", 20),
    ]


def test_direct_target_uses_native_streaming_sink(spark, settings, tmp_path):
    options = {"path": f"{tmp_path}/out"}
    connector = {
        "type": "connector",
        "format": "parquet",
        "options": options,
        "direct": True,
    }
    job = ReplicationJob(
        spark, settings | {"target": connector, "deletes": "skip_flagged"}
    )
    job.create_target()
    job.run()
    new_changes = [make_stock_change(3, 1, 0, "true"), make_stock_change(4, 3, 30)]
    write_parquet_file(tmp_path / "topic" / "second.parquet", new_changes)
    assert rows(job.run().read().select("sku", "quantity")) == [
        (1, 10),
        (2, 20),
        (3, 30),
    ]
    assert (tmp_path / "out" / "_spark_metadata").exists()


def test_replace_allows_named_connector_table_but_rejects_path(
    spark, settings, tmp_path
):
    def make_job(sink_format: str, **options) -> ReplicationJob:
        connector = {"type": "connector", "format": sink_format, "options": options}
        return ReplicationJob(
            spark, settings | {"target": connector, "deletes": "skip_flagged"}
        )

    for _ in range(2):
        make_job("noop", table="stock").create_target(replace=True)
    with pytest.raises(SettingsError, match="addressed by a path"):
        make_job("parquet", path=f"{tmp_path}/topic").create_target(replace=True)
    assert (tmp_path / "topic" / "first.parquet").exists()


def test_watch_command_requires_only_source(spark, tmp_path, capsys):
    payloads = [
        {"after": {"ID": encode_variable_decimal(1000 + n), "EMAIL": "x"}}
        for n in range(50)
    ]
    envelopes = [
        make_message(n, {"payload": payload}) for n, payload in enumerate(payloads)
    ]
    write_parquet_file(tmp_path / "topic" / "first.parquet", envelopes)
    settings_file = tmp_path / "settings.json"
    settings_file.write_text(
        json.dumps({"source": {"type": "folder", "path": f"{tmp_path}/topic"}})
    )
    assert main(["watch", str(settings_file)]) == 0
    schema_output, _, batch_output = capsys.readouterr().out.partition("Batch 0\n")
    assert "EMAIL: string" in schema_output
    assert [json.loads(line)["ID_numeric"] for line in batch_output.splitlines()] == [
        *range(1000, 1050)
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"keys": []}, "keys is missing"),
        ({"keys": "sku"}, "keys has a value of the wrong type"),
        ({"keys": ["SKU"]}, "the key"),
        ({"chekpoint": "x"}, "chekpoint is not a setting"),
        ({"shape": "flat"}, "shape must be one of"),
        ({"start": "yesterday"}, "start must be"),
        ({"start": {"first": 1}}, "start must map"),
        ({"schema": "SKU bigint,"}, "not valid DDL"),
        ({"schema": {"sample": 1}}, "schema.infer_from is missing"),
        ({"source": {"type": "kafka", "topic": "t"}}, "source.servers is missing"),
        ({"target": {"type": "parquet", "path": "p", "buckets": 0}}, "at least 1"),
        ({"target": {"type": "connector", "format": "f"}}, "cannot remove rows"),
        ({"columns": {"sku": "sku"}}, "which the schema does not have"),
        (
            {"columns": {"sku": {"field": "SKU", "decode": "key"}}},
            "decodes a field that is no",
        ),
        (
            {"columns": {"c": {"field": "UNIT_COST", "decode": "decimal(39,0)"}}},
            "must decode as",
        ),
        ({"deletes": "flag"}, "needs a column that stores __deleted"),
        ({"order": "source_time"}, "needs a column that stores __source_ts_ms"),
        (
            {"shape": "envelope", "deletes": "skip_flagged"},
            "envelopes carry no delete flag",
        ),
        ({"checkpoint": "/"}, "must lie apart"),
    ],
)
def test_invalid_settings_are_rejected_before_any_write(
    spark, settings, tmp_path, change, complaint
):
    with pytest.raises(SettingsError, match=complaint):
        ReplicationJob(spark, settings | change)
    assert [path.name for path in tmp_path.iterdir()] == ["topic"]


def test_rejects_target_with_mismatched_key(spark, settings):
    ReplicationJob(spark, settings).create_target()
    with pytest.raises(SettingsError, match="the target is keyed by"):
        ReplicationJob(spark, settings | {"keys": ["sku"]}).run()


def test_rejects_empty_target_with_existing_checkpoint(spark, settings, tmp_path):
    table = ReplicationJob(spark, settings).run()
    new_target_settings = settings | {
        "target": {"type": "parquet", "path": f"{tmp_path}/other"}
    }
    for action in (
        ReplicationJob(spark, settings).create_target,
        ReplicationJob(spark, new_target_settings).run,
    ):
        with pytest.raises(SettingsError, match="needs a new checkpoint"):
            action()
    assert table.read().count() == 2


def test_cli_manages_table_lifecycle(spark, settings, tmp_path, capsys):
    settings_file = tmp_path / "settings.json"
    table_path = settings["target"]["path"]
    settings_file.write_text(json.dumps(settings))
    assert [main([command, str(settings_file)]) for command in ("check", "watch")] == [
        0,
        0,
    ]
    assert "-1.2500" in capsys.readouterr().out
    assert main(["show", table_path]) == 2 and not (tmp_path / "checkpoint").exists()

    assert [
        main([command, str(settings_file)]) for command in ("create", "replicate")
    ] == [0, 0]
    for command in (
        ["rebucket", table_path, "2"],
        ["compact", table_path],
        ["show", table_path],
    ):
        assert main(command) == 0
    assert "2 bucket(s)" in capsys.readouterr().out
    assert KeyedTable(spark, table_path).read().count() == 2


@pytest.mark.parametrize("text", ["{", "[]", "{}"])
def test_cli_reports_invalid_settings(spark, tmp_path, capsys, text):
    (tmp_path / "settings.json").write_text(text)
    assert main(["replicate", f"{tmp_path}/settings.json"]) == 2
    assert "invalid settings" in capsys.readouterr().err


def test_cli_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    assert main(["jobs"]) == 0 and "partition_load" in capsys.readouterr().out
    assert (
        main(["describe", "partition_load"]) == 0
        and "load_ratio" in capsys.readouterr().out
    )
    output_path = f"{tmp_path}/result"
    assert (
        main(["run", "partition_load", f"{data_root}/sf0.001", "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).select("topic").distinct().count() == 4
