"""Tests for physical plan properties that determine job performance on large inputs."""

import re

import pytest

from rowrelay.plans.catalog import discover_jobs


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain_job(job: str) -> str:
        discover_jobs()[job](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job",
    [
        "rename_for_sink",
        "filter_operations",
        "project_business",
        "column_changes",
        "decode_signed_decimals",
        "undeleted_rows",
        "reconcile_with_source",
    ],
)
def test_messages_are_parsed_once_without_python_udfs(plan_of, job):
    plan = plan_of(job)
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_latest_per_key_applies_group_limit_before_single_shuffle(plan_of):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of("latest_per_key"), re.MULTILINE)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("decode_archive_keys", "email"),
        ("daily_table_growth", "email"),
        ("approx_distinct_keys", "msg_offset"),
        ("compare_delete_filters", "msg_key"),
        ("scan_keyed_table", "__op"),
    ],
)
def test_scans_prune_unused_columns(plan_of, job, unread):
    (read_schema,) = re.findall("ReadSchema: .*", plan_of(job))
    assert unread not in read_schema
