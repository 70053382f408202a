"""Tests that a failed built-in job resumes using only the state in its work directory."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from rowrelay.plans.catalog import discover_jobs
from rowrelay.plans.inputs import BARE, TOPIC_FORMATS, WRAPPED
from rowrelay.plans.sql import load_expected_sql
from tests.odd_tables import EdgeCaseTables
from tests.support import to_multiset, connect_duckdb, rows, write_parquet_file

JOBS, SQL = discover_jobs(), load_expected_sql()
IN_PLACE_JOBS = [
    "replicate_live_rows",
    "replicate_bare_changes",
    "land_message_text",
    "route_by_source_table",
    "stream_hourly_change_counts",
    "stream_change_bursts",
    "stream_compare_feeds",
]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def get_actual_and_expected(job: str, result_df, data_dir):
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(SQL[job])
        expected = to_multiset(
            [column[0] for column in cursor.description], cursor.fetchall()
        )
    return to_multiset(result_df.columns, result_df.collect()), expected


@pytest.fixture(scope="module")
def in_place(spark, tmp_path_factory):
    """Run each job on three-file topics where each file duplicates some rows of the previous one."""
    data_dir = tmp_path_factory.mktemp("topics")
    work_root = tmp_path_factory.mktemp("work")
    tables = EdgeCaseTables(seed=3).tables()
    for topic in TOPIC_FORMATS:
        for file_index in range(3):
            messages = (
                tables[topic][file_index::3] + tables[topic][(file_index - 1) % 3 :: 12]
            )
            write_parquet_file(
                data_dir / f"{topic}.parquet" / f"{file_index}.parquet", messages
            )

    def run_job(job: str):
        result_df = JOBS[job](spark, str(data_dir), work_dir=f"{work_root}/{job}")
        copied_files = list((work_root / job).glob("*_messages/**/*.parquet"))
        return *get_actual_and_expected(job, result_df, data_dir), copied_files

    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(run_job, job) for job in IN_PLACE_JOBS}


@pytest.mark.parametrize("job", IN_PLACE_JOBS)
def test_multi_file_topic_is_read_in_place_and_deduplicated(in_place, job):
    actual, expected, copied_files = in_place[job].result()
    assert (actual, copied_files) == (expected, [])
