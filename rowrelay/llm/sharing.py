"""Find rows with duplicate keys in skewed data, where most keys are unique and a few are hot."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A key is hot if it occurs at least HOT_COUNT times in a SAMPLE_SHARE fraction of the input.
HOT_COUNT, SAMPLE_SHARE = 8, 1 / 64
# Caps the broadcast size. Any key beyond the cap accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 65_536


def filter_duplicate_keys(
    source: DataFrame,
    extract_keys: Callable[[DataFrame], DataFrame],
    key: str,
    label: str | None = None,
) -> DataFrame:
    """Return the rows of `extract_keys(source)` with a duplicate `key`, dropping that column.

    If a `label` column is given, all rows of a key receive the label of one of them, usually the
    minimum. This takes one shuffle where an aggregate and a join would take two. Hot keys are
    salted across all tasks: their rows need not be co-located, because a sample already proves the
    key is duplicated and supplies its label. Sampling never affects which rows are returned.
    """
    label_col = F.col(label) if label else F.lit(True)
    hot_keys = (
        extract_keys(source.sample(SAMPLE_SHARE, seed=0))
        .groupBy(key)
        .agg(F.min(label_col).alias("sampled"), F.expr("count(*) AS samples"))
        .filter(F.col("samples") >= HOT_COUNT)
        .orderBy(F.desc("samples"), key)
        .limit(MAX_HOT_KEYS)
    )
    keyed_df = extract_keys(source)
    key_window = Window.partitionBy(key, "salt")
    label = label or "unused"
    return (
        keyed_df.join(F.broadcast(hot_keys.drop("samples")), key, "left")
        .withColumn(
            "salt", F.when(F.col("sampled").isNotNull(), F.hash(*keyed_df.columns))
        )
        .withColumn(label, F.coalesce("sampled", label_col))
        .withColumns(
            {
                label: F.min(label).over(key_window),
                "sharers": F.count("*").over(key_window),
            }
        )
        .filter("sharers > 1 OR salt IS NOT NULL")
        .select(*keyed_df.drop(key).columns)
    )
