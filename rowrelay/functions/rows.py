"""Predicates on change events, and helpers for building column lists."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowrelay.model import CREATE, DELETED, OP, READ, UPDATE


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def pushdown_barrier(column: Column) -> Column:
    """Wrap `column`, for use in a select, so predicate pushdown cannot inline it into filters.

    Catalyst pushes a filter below the projection that computes its input, which re-evaluates the
    expression for each predicate. It does not push such a filter below a generator.
    """
    return F.explode_outer(F.array(column))


def any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")


def has_key(key_columns: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in key_columns))


def is_deleted() -> Column:
    """Return whether the delete flag is exactly "true". Never null."""
    return F.expr(f"{DELETED} <=> 'true'")


def passes_flag_filter() -> Column:
    """Return whether the delete flag is non-null and not exactly "true". Never null."""
    return F.expr(f"{DELETED} IS NOT NULL AND {DELETED} != 'true'")


def passes_operation_filter() -> Column:
    """Return whether the operation is a create, update or snapshot read. Never null."""
    return F.expr(f"{OP} IS NOT NULL AND {OP} IN ('{CREATE}', '{UPDATE}', '{READ}')")


def row_state(columns: Sequence[str]) -> Column:
    """Return the row state after an event: values or a tombstone. Never null, so `=` is safe."""
    deleted = is_deleted()
    return F.struct(
        deleted.alias("deleted"), F.when(~deleted, F.struct(*columns)).alias("row")
    )


def differing_fields(left: Column, right: Column, field_names: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two structs, using null-safe equality."""
    mismatches = [
        F.when(~left[name].eqNullSafe(right[name]), name) for name in field_names
    ]
    return F.array_compact(F.array(*mismatches))
