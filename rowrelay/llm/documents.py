"""Shared helpers for document tables with `doc_id`, `text` and optional extra columns."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowrelay.sources.tables import estimate_input_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1
DOC_KEY_COLUMNS = ["doc", "variant"]
# Cap the number of ranges, because their lower bounds are embedded in the query plan.
MAX_RANGES = 100_000
# The minimum split size Spark uses when reading files.
_MIN_SPLIT_BYTES = 4 << 20


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def sortable_id() -> Column:
    """Return `doc_id` as a long, replacing null with `MAX_DOC_ID` so that it sorts last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def doc_key_columns() -> list[Column]:
    """Build the non-null `DOC_KEY_COLUMNS`. A hash distinguishes texts that share an id."""
    return [sortable_id().alias("doc"), F.hash(text_or_empty()).alias("variant")]


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition file inputs too small for one split per core. Larger inputs are unchanged."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    is_small = (
        len(docs.inputFiles()) < cores
        and 0 < estimate_input_bytes(docs) < cores * _MIN_SPLIT_BYTES
    )
    return docs.repartition(cores) if is_small else docs


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest each row in a `row` struct alongside `columns` to avoid column name collisions."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `extra_columns`, replacing columns of the same name."""
    field_names = rows.schema["row"].dataType.names
    columns = {
        n.lower() if n.lower() in extra_columns else n: F.col("row")[n]
        for n in field_names
    } | extra_columns
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def join_doc_attributes(
    docs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join full documents to a much narrower attribute table on `DOC_KEY_COLUMNS`.

    A shuffle hash join with `attributes` as the build side avoids sorting the documents. The
    attribute table grows with the corpus, so it is not broadcast even when it would fit, and the
    plan is the same at every scale.
    """
    return docs.join(attributes.hint("shuffle_hash"), DOC_KEY_COLUMNS, how)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def indices(count: Column) -> Column:
    """Return the array 0, 1, ... `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build a constant array, passed to Spark as one JSON literal instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


@dataclass(frozen=True)
class IdRanges:
    """Ranges of `sortable_id` with similar document counts, for parallel processing in id order.

    `firsts` holds the inclusive lower bound of each range. Unlike those of `repartitionByRange`,
    these bounds are computed once, so they are stable across queries and task retries.
    """

    firsts: Sequence[int]

    @classmethod
    def of(cls, docs: DataFrame) -> "IdRanges":
        """Compute one range per input split or core. Only the id column is read."""
        ids_df = docs.select(
            sortable_id().alias("doc"), F.spark_partition_id().alias("split")
        )
        min_id, max_partition_id = ids_df.agg(F.min("doc"), F.max("split")).first()
        if min_id is None:
            return cls([MAX_DOC_ID])
        cores = docs.sparkSession.sparkContext.defaultParallelism
        num_ranges = min(MAX_RANGES, max(max_partition_id + 1, cores))
        quantiles = F.from_json(
            F.lit(json.dumps([n / num_ranges for n in range(num_ranges)])),
            "array<double>",
        )
        (lower_bounds,) = ids_df.agg(
            F.percentile_approx("doc", quantiles, max(1000, 4 * num_ranges))
        ).first()
        return cls(sorted({min_id, *lower_bounds}))

    def __len__(self) -> int:
        return len(self.firsts)

    def first_of(self, range_index: Column) -> Column:
        return F.get(long_array(self.firsts), range_index)

    def number_of(self, doc_id: Column) -> Column:
        """Return the zero-based index of the range containing `doc_id`, using binary search."""
        steps = [1 << bit for bit in reversed(range(len(self).bit_length()))]
        return F.aggregate(
            F.lit(steps),
            F.lit(0),
            lambda low, step: F.when(
                self.first_of(low + step) <= doc_id, low + step
            ).otherwise(low),
        )
