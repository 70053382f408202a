"""Check built-in jobs against their DuckDB SQL, if any, on ordinary, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from rowrelay.plans.catalog import discover_jobs
from rowrelay.plans.sql import load_expected_sql
from tests.odd_tables import EdgeCaseTables, write_tables
from tests.support import to_multiset, configured, connect_duckdb

JOBS, SQL = discover_jobs(), load_expected_sql()

# Lower the thresholds so the small edge-case tables exercise the code paths for large tables.
SMALL_THRESHOLDS = {
    "operators.skew.ROWS_PER_SAMPLE": 5,
    "sources.replay.MIN_FILE_ROWS": 50,
    "sources.tables.BYTES_PER_BUCKET": 1000,
    "sinks.keyed_table.MANY_DELTAS": 2,
    "sinks.target.MAX_FILES_PER_TASK": 2,
}


@pytest.fixture(scope="module", params=["ordinary", "odd", "empty"])
def outcomes(request, spark, data_root, tmp_path_factory):
    """Map each selected job to a future of (actual, expected). Jobs run concurrently to save time."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["outcomes"] == request.param
    }
    with ExitStack() as stack:
        data_dir = data_root / "sf0.001"
        if request.param != "ordinary":
            data_dir = tmp_path_factory.mktemp(f"{request.param} tables")
            write_tables(
                data_dir,
                EdgeCaseTables(seed=1).tables() if request.param == "odd" else {},
            )
        if request.param == "odd":
            patch = stack.enter_context(pytest.MonkeyPatch.context())
            for name, value in SMALL_THRESHOLDS.items():
                patch.setattr(f"rowrelay.{name}", value)
            stack.enter_context(
                configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
            )
        connection = stack.enter_context(connect_duckdb(data_dir))

        def run_job(job: str):
            result_df = JOBS[job](spark, str(data_dir))
            actual = sorted(result_df.columns), to_multiset(
                result_df.columns, result_df.collect()
            )
            if job not in SQL:
                return actual, None
            cursor = connection.cursor().execute(SQL[job])
            expected_columns = [column[0] for column in cursor.description]
            return actual, (
                sorted(expected_columns),
                to_multiset(expected_columns, cursor.fetchall()),
            )

        with ThreadPoolExecutor(6) as pool:
            return {
                job: pool.submit(run_job, job) for job in JOBS if job in selected_jobs
            }


@pytest.mark.parametrize("job", SQL)
def test_job_matches_reference_sql(outcomes, job):
    (actual_columns, actual), (expected_columns, expected) = outcomes[job].result()
    assert actual_columns == expected_columns
    assert (actual - expected, expected - actual) == ({}, {})
