"""Replication with partial updates, schema evolution and net change feeds."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowrelay.model import MESSAGE_SCHEMA, POSITION_COLUMNS
from rowrelay.operators.changes import keyed_only
from rowrelay.operators.parsing import STRING_MAP_TYPE, with_payload
from rowrelay.operators.reconcile import to_change_feed
from rowrelay.sinks.append_log import AppendLog
from rowrelay.sinks.keyed_table import KeyedTable
from rowrelay.streaming.replication import Replicator
from rowrelay.streaming.stream import Batch, Stream, cached

EXTRA = "_extra"
# Added columns are prefixed so that source names cannot collide with declared columns.
ADDED_PREFIX = "added_"
# Matches valid source column names. Any other name is a misspelling or metadata.
SOURCE_COLUMN_PATTERN = r"\A[A-Z0-9_]+\z"


def position_column_name(column: str) -> str:
    """Return the name of the column that holds the position of the last change to set `column`."""
    return f"{column}__set_at"


def with_column_positions(
    df: DataFrame, set_conditions: dict[str, Column]
) -> DataFrame:
    """Add a position column for each column in `set_conditions`, populated where its condition holds.

    Rows without a position, such as a table's initial rows, get the lowest possible position.
    """
    null_position = [
        F.lit(None).cast(MESSAGE_SCHEMA[name].dataType).alias(name)
        for name in POSITION_COLUMNS
    ]
    position = F.struct(
        *(
            POSITION_COLUMNS
            if set(POSITION_COLUMNS) <= set(df.columns)
            else null_position
        )
    )
    return df.withColumns(
        {
            position_column_name(c): F.when(is_set, position)
            for c, is_set in set_conditions.items()
        }
    )


def merge_partial_updates(changes: Stream, table: KeyedTable) -> None:
    """Apply partial updates: each column takes its value from the last change that set it.

    Both the table and the changes must have the columns added by `with_column_positions`. Positions
    are tracked per column, so the result is the same for any delivery order, batching or replay.
    """
    layout = table.layout()
    keys, columns = layout.keys, layout.schema.names
    position_cols = {
        name: position_column_name(name)
        for name in columns
        if position_column_name(name) in columns
    }
    latest_exprs = [
        F.expr(f"max_by(struct({c}, {pos}), {pos}) AS {c}")
        for c, pos in position_cols.items()
    ]

    def get_latest_values(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(*latest_exprs)
            .selectExpr(*keys, *(f"{c}.*" for c in position_cols))
        )

    def process_batch(batch: Batch) -> None:
        updates_df = batch.scratch.keep(get_latest_values(batch.rows))
        stored_df = table.snapshot().lookup(updates_df.select(*keys))
        table.merge(get_latest_values(stored_df.unionByName(updates_df)))

    changes.transform(keyed_only, keys).select(*columns).for_each_batch(process_batch)


def with_extra_members(messages: DataFrame, declared: StructType) -> DataFrame:
    """Add a map of the payload's undeclared source columns, as text or compact JSON."""

    def is_extra(name: Column, value: Column) -> Column:
        return ~name.isin(declared.names) & name.rlike(SOURCE_COLUMN_PATTERN)

    parsed_df = with_payload(messages, EXTRA, STRING_MAP_TYPE)
    return parsed_df.withColumn(EXTRA, F.map_filter(EXTRA, is_extra))


def replicate_with_schema_evolution(changes: Stream, replicator: Replicator) -> None:
    """Replicate into a `KeyedTable`, adding a string column for each new source column.

    The changes must have the table's declared columns and the map added by `with_extra_members`.
    """
    table = replicator.target

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as df:
            layout = table.layout()
            added_fields = _added_field_names(layout.schema)
            row_count, extra_fields = _collect_count_and_extra_fields(df, layout.keys)
            if new_fields := sorted(extra_fields - set(added_fields)):
                table.add_columns(
                    [
                        StructField(ADDED_PREFIX + name, StringType())
                        for name in new_fields
                    ]
                )
            columns = [
                f"{EXTRA}['{name}'] AS {ADDED_PREFIX}{name}"
                for name in (*added_fields, *new_fields)
            ]
            evolved_df = df.selectExpr("*", *columns).drop(EXTRA)
            replicator.handle(batch.with_rows(evolved_df), is_empty=row_count == 0)

    changes.for_each_batch(process_batch)


def _collect_count_and_extra_fields(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, set[str]]:
    """Return the total row count and the undeclared field names in rows with a non-null key.

    Observations need no shuffle, so both come from the single stage that parses and caches the rows.
    """
    count_observation = Observation()
    fields_observation = Observation()
    (
        keyed_only(df.observe(count_observation, F.count("*").alias("count")), keys)
        .select(F.explode(F.map_keys(EXTRA)).alias("name"))
        .observe(fields_observation, F.collect_set("name").alias("names"))
        .write.save(format="noop", mode="append")
    )
    return count_observation.get["count"], set(fields_observation.get["names"])


def unpivot_added_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot columns added by schema evolution into field_name and value_text rows, skipping nulls."""
    map_entries = ", ".join(
        f"'{name}', {ADDED_PREFIX}{name}" for name in _added_field_names(df.schema)
    )
    explode_expr = f"explode(CAST(map({map_entries}) AS MAP<STRING, STRING>)) AS (field_name, value_text)"
    return df.selectExpr(*keys, explode_expr).filter("value_text IS NOT NULL")


def _added_field_names(schema: StructType) -> list[str]:
    added_cols = [name for name in schema.names if name.startswith(ADDED_PREFIX)]
    return [name.removeprefix(ADDED_PREFIX) for name in added_cols]


def for_each_net_change(
    changes: Stream, table: KeyedTable, handler: Callable[[Batch], None]
) -> None:
    """Upsert each batch, then call `handler` with its net changes: the key, `before` and `after`.

    A replayed batch is not applied again, and `handler` receives the same changes as the first time.
    """

    def process_batch(batch: Batch) -> None:
        if version := table.upsert(batch.rows, batch.token):
            handler(batch.with_rows(version.changes()))

    changes.transform(keyed_only, table.layout().keys).for_each_batch(process_batch)


def publish_net_changes(changes: Stream, table: KeyedTable, path: str) -> AppendLog:
    """Replicate `changes` to `table`, and log each batch's inserts, updates and deletes at `path`."""
    layout = table.layout()
    value_cols = [name for name in layout.schema.names if name not in layout.keys]
    metadata_schema = StructType.fromDDL(
        "batch_id bigint, batch_label string, change_type string"
    )
    log = AppendLog(changes.spark, path, StructType([*metadata_schema, *layout.schema]))

    def publish_batch(batch: Batch) -> None:
        batch_metadata = {
            "batch_id": F.lit(batch.id).cast("bigint"),
            "batch_label": F.lit(batch.label).cast("string"),
        }
        log.append(
            to_change_feed(batch.rows, layout.keys, value_cols).withColumns(
                batch_metadata
            ),
            batch.token,
        )

    for_each_net_change(changes, table, publish_batch)
    return log
