"""A primary-key table on plain Parquet, supporting a single writer and concurrent readers.

    versions/<n>.json   the table layout and the list of parts in version n
    data/part-<id>/     an immutable part with at most one row per key

The first part is usually the *base*, which Spark has bucketed by key. An upsert appends a *delta*,
so its cost depends on the batch size rather than the table size. Reads deduplicate the deltas by
key and join them to the base without shuffling the base. Writing the version file commits the
change: any failure before that leaves the table unchanged.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rowrelay.files import Journal, Location, ManagedDirectory
from rowrelay.functions.rows import has_key, quoted
from rowrelay.model import POSITION_COLUMNS, REMOVE
from rowrelay.operators.changes import latest_per_key
from rowrelay.operators.schema_guard import require_columns
from rowrelay.operators.skew import salted_join
from rowrelay.sinks.buckets import (
    bucket_id_from_filename,
    read_bucketed,
    write_bucketed,
)
from rowrelay.sinks.target import BUCKET, VERSION, Layout, NullKeyError
from rowrelay.sources.tables import estimate_bucket_count, union_all

# Compact once there are at least this many deltas and their total row count exceeds the base's.
# Compaction then costs at most twice as much as the upserts that wrote those deltas.
MANY_DELTAS = 8


@dataclass(frozen=True)
class Part:
    """Metadata for one data directory. `buckets` is set only for a base part."""

    folder: str
    rows: int
    buckets: int | None = None


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of one table version, unaffected by later writes."""

    data: Location
    number: int
    layout: Layout
    parts: tuple[Part, ...] = ()
    # The most recent idempotency token and the version that its upsert committed.
    token: str | None = None
    token_version: int | None = None

    @property
    def base(self) -> Part | None:
        return next((part for part in self.parts if part.buckets), None)

    @property
    def deltas(self) -> list[Part]:
        return [part for part in self.parts if not part.buckets]

    def read(self, with_bucket: bool = False) -> DataFrame:
        """Read this version. `with_bucket` adds a `bucket` column (needs a fixed bucket count)."""
        rows = self._visible(self.winners())
        return (
            rows.select("*", self.layout.bucket().alias("bucket"))
            if with_bucket
            else rows
        )

    def lookup(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows matching `lookup_keys`, which holds some or all of the key columns."""
        return self._visible(self._resolve(self._matching(lookup_keys), self.parts))

    def changes(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the key and the `before` and `after` images of rows this version's upsert changed.

        Each image is a struct of `columns` (all columns by default), or null if the row did not
        exist at that point.
        """
        layout = self.layout
        image = F.when(~F.col(REMOVE), F.struct(*columns or layout.schema.names))
        sort_key = F.struct(*layout.order_by, VERSION)
        return (
            self._matching(self._scan(self.parts[-1:]).select(*layout.keys))
            .groupBy(*layout.keys)
            .agg(
                F.max_by(image, F.when(F.col(VERSION) < self.number, sort_key)).alias(
                    "before"
                ),
                F.max_by(image, sort_key).alias("after"),
            )
            .filter("NOT before <=> after")
        )

    def winners(self) -> DataFrame:
        """Return the latest stored row for each key, including hidden columns and tombstones."""
        if not (self.base and self.deltas):
            return self.reshuffled()
        keys = list(self.layout.keys)
        order_cols = [*self.layout.order_by, VERSION]
        # Co-partition the deltas with the base so deduplication and the join share one shuffle.
        deltas = self._scan(self.deltas).repartition(
            self.base.buckets, *map(quoted, keys)
        )
        base_df = self._bucketed_base()
        delta_df = self._resolve(deltas, self.deltas)
        # The unmatched side of the outer join is all nulls, so it sorts lowest.
        delta_is_newer = " > ".join(
            f"struct({', '.join(f'{side}.{quoted(name)}' for name in order_cols)})"
            for side in ("new", "old")
        )
        columns = [
            c if name in keys else f"if({delta_is_newer}, new.{c}, old.{c}) AS {c}"
            for name, c in zip(base_df.columns, map(quoted, base_df.columns))
        ]
        return (
            base_df.alias("old")
            .join(delta_df.alias("new"), keys, "full")
            .selectExpr(*columns)
        )

    def reshuffled(self) -> DataFrame:
        """Like `winners`, but for rewrites: parallelism is not capped by the old bucket count."""
        return self._resolve(self._scan(self.parts), self.parts)

    def _stored_schema(self) -> StructType:
        schema = StructType([*self.layout.schema, *self.layout.hidden]).toNullable()
        return schema.add(REMOVE, BooleanType()).add(VERSION, LongType())

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        reader = self.data.spark.read.schema(self._stored_schema())
        paths = [(self.data / part.folder).path for part in parts]
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _bucketed_base(self) -> DataFrame:
        path = (self.data / self.base.folder).path
        schema = self._stored_schema()
        return read_bucketed(
            self.data.spark, path, schema, self.layout.hashed, self.base.buckets
        )

    def _buckets_with(self, keys: DataFrame) -> DataFrame:
        """Read the base, pruned to the buckets for `keys` if it has enough buckets to benefit."""
        base = self._bucketed_base()
        layout = replace(self.layout, buckets=self.base.buckets)
        if not layout.shuffles_by_bucket:
            return base
        (bucket_ids,) = keys.agg(F.collect_set(layout.bucket())).first()
        return base.filter(bucket_id_from_filename().isin(bucket_ids))

    def _matching(self, keys_df: DataFrame) -> DataFrame:
        layout, join_keys = self.layout, keys_df.columns
        # Cast to the table's types because equal numbers of different types hash differently.
        keys_df = keys_df.select(
            [F.col(c).cast(layout.schema[c].dataType) for c in join_keys]
        ).distinct()
        if set(join_keys) != set(layout.keys):
            # A full key matches at most one row per part, but a partial key can be skewed.
            row_count = sum(part.rows for part in self.parts)
            return salted_join(
                self._scan(self.parts), keys_df, join_keys, "left_semi", row_count
            )
        scans = [
            self._scan(self.deltas),
            *([self._buckets_with(keys_df)] if self.base else []),
        ]
        return union_all(scan.join(keys_df, join_keys, "left_semi") for scan in scans)

    def _resolve(self, stored_df: DataFrame, parts: Sequence[Part]) -> DataFrame:
        if len(parts) <= 1:
            return stored_df
        return latest_per_key(
            stored_df, self.layout.keys, [*self.layout.order_by, VERSION]
        )

    def _visible(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(f"NOT {REMOVE}").selectExpr(
            *map(quoted, self.layout.schema.names)
        )


class KeyedTable:
    """A handle to the keyed table at `path`. All metadata is read from the table itself.

    If `keep_versions` is set, `clean_up` runs after each upsert.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        self.path = path
        self.keep_versions = keep_versions
        self._data = Location(spark, path) / "data"
        self._versions = Journal(Location(spark, path) / "versions")
        self._last_seen: Snapshot | None = None
        self._written: dict[str, ManagedDirectory] = {}
        self._counted: tuple[tuple[Part, ...], int] = (), 0

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        layout: Layout,
        rows: DataFrame | None = None,
    ) -> "KeyedTable":
        """Create the table via `reset`, atomically replacing any existing table."""
        table = cls(spark, path)
        table.reset(layout, rows)
        return table

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        layout: Layout,
        keep_versions: int | None = 20,
    ) -> "KeyedTable":
        """Open the table for a long-running writer, creating an empty one if none exists."""
        table = cls(spark, path, keep_versions)
        if not table.exists():
            table.reset(layout)
        return table

    def exists(self) -> bool:
        return self._versions.length() > 0

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot for version `number`, defaulting to the latest."""
        number = self._versions.length() - 1 if number is None else number
        if number < 0:
            raise FileNotFoundError(f"there is no keyed table at {self.path}")
        if self._last_seen is None or self._last_seen.number != number:
            record = self._versions.read(number)
            layout = Layout.from_json(record.pop("layout"))
            parts = tuple(Part(**part) for part in record.pop("parts"))
            self._last_seen = Snapshot(self._data, number, layout, parts, **record)
        return self._last_seen

    def layout(self) -> Layout:
        return self.snapshot().layout

    def read(self, with_bucket: bool = False) -> DataFrame:
        """Read the latest version of the table."""
        return self.snapshot().read(with_bucket)

    def row_count(self) -> int:
        """Return the row count, updating the cached count incrementally after a single upsert."""
        current, (parts, count) = self.snapshot(), self._counted
        if current.deltas and current.parts[:-1] == parts:
            changes_df = current.changes(current.layout.keys)
            count += changes_df.selectExpr("count(after) - count(before)").first()[0]
        elif current.parts != parts:
            count = current.read().count()
        self._counted = current.parts, count
        return count

    def reset(self, layout: Layout, rows: DataFrame | None = None) -> None:
        """Overwrite the table with `layout` and `rows` as a new version. Keys must be unique."""
        empty = Snapshot(self._data, self._versions.length(), layout)
        self._commit(empty if rows is None else self._with_base(empty, rows))

    def upsert(self, rows: DataFrame, token: str | None = None) -> Snapshot | None:
        """Deduplicate `rows` by key, ordering by `order_by` then message position, and `merge`."""
        layout = self.layout()
        order_cols = [
            c
            for c in dict.fromkeys([*layout.order_by, *POSITION_COLUMNS])
            if c in rows.columns
        ]
        return self.merge(
            latest_per_key(rows, layout.keys, order_cols or layout.keys), token
        )

    def merge(self, rows: DataFrame, token: str | None = None) -> Snapshot | None:
        """Merge rows with unique keys, deleting those flagged in the `_remove` column.

        Returns the new snapshot, or None if `rows` is empty. `token` is an idempotency token:
        repeating the most recent one writes nothing and returns the snapshot it originally
        committed, so a read-modify-write can be replayed safely.
        """
        current = self.snapshot()
        if token is not None and token == current.token:
            return self.snapshot(current.token_version)
        if _needs_compaction(current):
            self.compact()
            current = self.snapshot()
        merged = self._with_part(replace(current, number=current.number + 1), rows)
        if merged.parts == current.parts:
            return None
        if token is not None:
            merged = replace(merged, token=token, token_version=merged.number)
        committed = self._commit(merged)
        if self.keep_versions:
            self.clean_up(self.keep_versions)
        return committed

    def delete_where(self, condition: Column) -> int:
        """Rewrite the table without the rows matching `condition` and return the number deleted."""
        current = self.snapshot()
        count = current.read().filter(condition).count()
        if count:
            remaining_df = current.winners().filter(
                F.col(REMOVE) | ~condition.eqNullSafe(True)
            )
            self._commit(self._with_base(_next_empty_snapshot(current), remaining_df))
        return count

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add columns without rewriting data files. The new columns are null in existing rows."""
        current = self.snapshot()
        layout = replace(
            current.layout, schema=StructType([*current.layout.schema, *fields])
        )
        self._commit(replace(current, number=current.number + 1, layout=layout))

    def rebucket(self, buckets: int) -> None:
        """Rewrite the table with a new bucket count."""
        current = self.snapshot()
        resized = replace(
            _next_empty_snapshot(current),
            layout=replace(current.layout, buckets=buckets),
        )
        self._commit(self._with_base(resized, current.reshuffled()))

    def compact(self) -> None:
        """Compact all parts into a new base so that reads become a plain scan."""
        current = self.snapshot()
        if current.deltas:
            rows = current.reshuffled()
            if not current.layout.order_by:
                # With `order_by`, tombstones must stay or a late, older change could restore a key.
                rows = rows.filter(f"NOT {REMOVE}")
            self._commit(self._with_base(_next_empty_snapshot(current), rows))

    def folders_in_use(self, keep_versions: int) -> set[str]:
        """Return the `data` subdirectory names used by the latest `keep_versions` versions."""
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        versions = range(self._versions.length())[-keep_versions:]
        return {
            part.folder for version in versions for part in self.snapshot(version).parts
        }

    def clean_up(self, keep_versions: int) -> int:
        """Delete parts written through this handle that no retained version references.

        A reader is safe while its snapshot is among the latest `keep_versions` versions. Parts
        written by earlier runs are not deleted. Returns the number of parts deleted.
        """
        superseded = self._written.keys() - self.folders_in_use(1)
        unused = (
            superseded - self.folders_in_use(keep_versions) if superseded else set()
        )
        for name in unused:
            self._written.pop(name).remove()
        return len(unused)

    def _with_base(self, pending: Snapshot, rows: DataFrame) -> Snapshot:
        return self._with_part(
            pending, rows, pending.layout.buckets or estimate_bucket_count(rows)
        )

    def _with_part(
        self, pending: Snapshot, rows: DataFrame, buckets: int | None = None
    ) -> Snapshot:
        """Write `rows` as the newest part of the uncommitted snapshot `pending`."""
        layout = pending.layout
        metrics = Observation()
        part_dir = ManagedDirectory(self._data, "part-")
        part_df = _to_storage_schema(rows, layout, pending.number)
        self._written[part_dir.name] = part_dir
        if buckets and replace(layout, buckets=buckets).shuffles_by_bucket:
            part_df = part_df.repartition(buckets, *map(quoted, layout.hashed))
        elif layout.buckets and not buckets:
            part_df = part_df.withColumn(BUCKET, layout.bucket())
            part_df = (
                part_df.hint("rebalance", BUCKET)
                if layout.shuffles_by_bucket
                else part_df
            )
        part_df = part_df.observe(
            metrics, F.expr("count(*)"), F.count_if(has_key(layout.keys))
        )
        if buckets:
            write_bucketed(part_df, part_dir.path, layout.hashed, buckets)
        else:
            part_df.write.parquet(
                part_dir.path, partitionBy=[BUCKET] if layout.buckets else None
            )
        row_count, valid_count = metrics.get.values()
        if row_count and valid_count == row_count:
            return replace(
                pending, parts=(*pending.parts, Part(part_dir.name, row_count, buckets))
            )
        self._written.pop(part_dir.name).remove()
        if valid_count < row_count:
            raise NullKeyError(row_count - valid_count)
        return pending

    def _commit(self, snapshot: Snapshot) -> Snapshot:
        record = {
            "layout": snapshot.layout.to_json(),
            "parts": [asdict(part) for part in snapshot.parts],
            "token": snapshot.token,
            "token_version": snapshot.token_version,
        }
        self._versions.write(snapshot.number, record)
        self._last_seen = replace(snapshot, layout=Layout.from_json(record["layout"]))
        return self._last_seen


def _to_storage_schema(rows: DataFrame, layout: Layout, version: int) -> DataFrame:
    """Project `rows` onto the columns of a stored part, in storage order."""
    require_columns(rows.schema, layout.schema)
    hidden_exprs = [
        (
            f.name
            if f.name in rows.columns
            else f"{f.dataType.simpleString()}(NULL) AS {f.name}"
        )
        for f in layout.hidden
    ]
    is_deleted = f"{REMOVE} <=> true" if REMOVE in rows.columns else "false"
    metadata_exprs = [f"{is_deleted} AS {REMOVE}", f"{version}L AS {VERSION}"]
    return rows.selectExpr(
        *map(quoted, layout.schema.names), *hidden_exprs, *metadata_exprs
    )


def _next_empty_snapshot(current: Snapshot) -> Snapshot:
    return replace(current, number=current.number + 1, parts=())


def _needs_compaction(current: Snapshot) -> bool:
    base_rows = current.base.rows if current.base else 0
    return (
        len(current.deltas) >= MANY_DELTAS
        and sum(p.rows for p in current.deltas) > base_rows
    )
