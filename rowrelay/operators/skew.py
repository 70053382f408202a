"""Salted joins that spread a skewed table's hot keys across multiple tasks.

Spark's adaptive skew join splits a partition only if both sides come directly from a shuffle.
An aggregated lookup side does not, so hot keys are salted explicitly. They are detected by
sampling, which affects only how the work is distributed; results are always exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.rows import quoted

# Inverse sampling rate, chosen so that each sampled row represents about one task's worth of work.
ROWS_PER_SAMPLE = 10_000
# Keys with fewer samples than this are too small to cause skew and are not split.
MIN_SAMPLES = 4
# Any key outside the top 1,024 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1024
MAX_SALTS = 16_384

_SALT = "_salt"


def may_have_hot_keys(row_count: int | None) -> bool:
    """Return whether the row count is unknown or large enough to justify sampling for hot keys."""
    return row_count is None or row_count > MIN_SAMPLES * ROWS_PER_SAMPLE


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys and the number of salt buckets for their rows."""

    hashes: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling `rows`, unless `row_count` is too small to have any."""
        if not may_have_hot_keys(row_count):
            return cls()
        top_keys = (
            rows.selectExpr(f"{_hash(keys)} AS hash")
            .sample(1 / ROWS_PER_SAMPLE, seed=0)
            .groupBy("hash")
            .agg(F.expr("count(*) AS samples"))
            .filter(f"samples >= {MIN_SAMPLES}")
            .orderBy(F.desc("samples"))
            .take(MAX_HOT_KEYS)
        )
        num_salts = min(top_keys[0].samples, MAX_SALTS) if top_keys else 1
        return cls(tuple(row.hash for row in top_keys), num_salts)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join against a `lookup` with few rows per key.

        Join keys must have the same types on both sides. Salts are derived deterministically from
        row values, so a retried task sends each row to the same partition.
        """
        if not self.hashes:
            return rows.join(lookup, list(keys), how)
        if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
            raise TypeError(f"the two sides differ in the types of {list(keys)}")
        is_hot = f"{_hash(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        num_salts = f"if({is_hot}, {self.salts}L, 1L)"
        salted_rows = rows.selectExpr(
            "*", f"pmod({_hash(rows.columns)}, {num_salts}) AS {_SALT}"
        )
        replicated_lookup = lookup.selectExpr(
            "*", f"explode(sequence(0L, {num_salts} - 1)) AS {_SALT}"
        )
        return salted_rows.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Detect hot keys and run `HotKeys.join`. `rows` should be cheap to sample, such as a scan."""
    return HotKeys.of(rows, keys, row_count).join(rows, lookup, keys, how)


def _hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"
