"""Targets with native upsert support: upserting connectors and catalog tables with MERGE.

Neither stores message positions, so conflicts across batches are resolved by last write wins.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowrelay.functions.rows import quoted
from rowrelay.model import POSITION_COLUMNS, REMOVE
from rowrelay.scratch import Scratch
from rowrelay.sinks.target import Layout, Target


@dataclass(frozen=True)
class ConnectorTarget(Target):
    """A data source whose append mode upserts on its own primary key. It cannot remove rows."""

    spark: SparkSession
    format: str
    options: Mapping[str, str]
    keys: Sequence[str]

    def create(
        self, layout: Layout, table_options: Mapping[str, str], replace: bool = False
    ) -> None:
        """Create the table from an empty DataFrame, with the connector's key and partition options.

        `replace` overwrites an existing table of the same name. It is rejected for tables addressed
        by `path`, because overwriting would delete the directory and any other files in it.
        """
        options = {**self.options, **table_options}
        if replace and "path" in map(str.lower, options):
            raise ValueError(
                "a table that is addressed by a path is not replaced; name a new path"
            )
        writer = self.spark.createDataFrame([], layout.declared_schema()).write.format(
            self.format
        )
        writer.mode("overwrite" if replace else "error").options(**options).save()

    def layout(self) -> Layout:
        return Layout(self.read().schema, self.keys)

    def read(self) -> DataFrame:
        return self.spark.read.format(self.format).options(**self.options).load()

    def merge(self, df: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            if REMOVE in df.columns:
                df, delete_count = scratch.keep_measured(df, F.count_if(REMOVE))
                if delete_count:
                    raise ValueError(
                        f"the {self.format} connector appends and cannot remove rows"
                    )
            writer = df.drop(*POSITION_COLUMNS, REMOVE).write.mode("append")
            writer.format(self.format).options(**self.options).save()


@dataclass(frozen=True)
class CatalogTarget(Target):
    """A catalog table in a format that supports MERGE INTO."""

    spark: SparkSession
    name: str
    keys: Sequence[str]

    def layout(self) -> Layout:
        return Layout(self.read().schema, self.keys)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def merge(self, df: DataFrame) -> None:
        columns = [quoted(name) for name in df.drop(*POSITION_COLUMNS, REMOVE).columns]
        assignments = {name: F.col(f"changes.{name}") for name in columns}
        merge_condition = " AND ".join(
            f"{self.name}.{k} = changes.{k}" for k in map(quoted, self.keys)
        )
        is_delete = F.expr(
            f"changes.{REMOVE} <=> true" if REMOVE in df.columns else "false"
        )
        # Materialize the source: MERGE scans it more than once and plans better with a known size.
        with Scratch(self.spark) as scratch:
            writer = (
                scratch.keep(df)
                .alias("changes")
                .mergeInto(self.name, F.expr(merge_condition))
            )
            writer = (
                writer.whenMatched(is_delete).delete().whenMatched().update(assignments)
            )
            writer.whenNotMatched(~is_delete).insert(assignments).merge()
