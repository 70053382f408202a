"""Independent DuckDB SQL queries that define each built-in job's expected output for the tests.

Each file is named after its job, in a directory named after the job's module, and reads the input
tables as views. It may also reference the relations defined in `shared/`, which are prepended as
common table expressions (CTEs).
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_expected_sql() -> dict[str, str]:
    """Return a self-contained query for each job that has one, keyed by job name."""
    query_dirs = [
        entry
        for entry in files(__name__).iterdir()
        if entry.is_dir() and entry.name != "shared"
    ]
    queries = {
        name: sql
        for directory in query_dirs
        for name, sql in _read_sql_files(directory).items()
    }
    return {name: build_standalone_sql(queries[name]) for name in sorted(queries)}


def build_standalone_sql(sql: str) -> str:
    """Return `sql` with the shared relations it depends on prepended as CTEs."""
    shared_sql = _read_sql_files(files(__name__) / "shared")
    ctes = [
        f"{name} AS (\n{shared_sql[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql, shared_sql))
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    filenames = sorted(
        file.name for file in directory.iterdir() if file.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): (directory / name).read_text("utf-8")
        for name in filenames
    }


def _resolve_dependencies(sql: str, shared_sql: dict[str, str]) -> list[str]:
    """Return the shared relations that `sql` depends on, each listed after its own dependencies."""
    direct_deps = [
        name for name in shared_sql if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(shared_sql[name], shared_sql), name)
    ]
