"""Track the messages a stream has delivered in a bitmap, with one bit per offset."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.rows import quoted
from rowrelay.model import OFFSET, message_id_columns
from rowrelay.scratch import Scratch
from rowrelay.sinks.append_log import AppendLog

# Each bitmap word covers 64 consecutive offsets, and each log partition about 16 million.
_WORD = f"{OFFSET} >> 6"
_STRETCH = f"{OFFSET} >> 24"
_OFFSET_BIT_EXPR = f"shiftleft(1L, int({OFFSET} & 63))"


def process_unseen_rows(
    df: DataFrame,
    token: str,
    path: str,
    scratch: Scratch,
    handler: Callable[[DataFrame], None],
) -> None:
    """Call `handler` with the rows whose position did not appear in any batch before `token`.

    `df` is read more than once, so it should be cached. Positions are logged at `path` under their
    batch's token, so a replay yields the same rows. Each batch reads only the partitions covering
    its offset ranges. Rows with a null offset are dropped.
    """
    word_keys = [
        *(name for name in message_id_columns(df.columns) if name != OFFSET),
        "_word",
    ]
    indexed_df = df.filter(f"{OFFSET} IS NOT NULL").withColumn("_word", F.expr(_WORD))
    masks_df = (
        indexed_df.groupBy(*word_keys, F.expr(f"{_STRETCH} AS stretch"))
        .agg(F.expr(f"bit_or({_OFFSET_BIT_EXPR}) AS _mask"))
        .withColumn("_token", F.lit(token))
    )
    log = AppendLog(df.sparkSession, path, masks_df.schema, ["stretch"])
    log.append(masks_df, token, stretches=F.collect_set("stretch"))
    if (
        duplicates_df := _find_duplicate_masks(log, token, word_keys, scratch)
    ) is not None:
        indexed_df = indexed_df.join(duplicates_df, word_keys, "left").filter(
            f"coalesce(_mask, 0) & {_OFFSET_BIT_EXPR} = 0"
        )
    handler(indexed_df.select(*map(quoted, df.columns)))


def _find_duplicate_masks(
    log: AppendLog, token: str, word_keys: list[str], scratch: Scratch
) -> DataFrame | None:
    """Return bitmasks of the last batch's positions seen in earlier batches, or None if there are none."""
    commit_metadata = log.last_notes()
    if commit_metadata["rows"] == log.row_count():
        return None
    is_current_batch = F.col("_token").eqNullSafe(token)
    current_mask, earlier_mask = (
        F.bit_or(F.when(cond, F.col("_mask")))
        for cond in (is_current_batch, ~is_current_batch)
    )
    overlap_df = (
        log.read_partitions(commit_metadata.get("stretches", []))
        .groupBy(*word_keys)
        .agg(current_mask.bitwiseAND(earlier_mask).alias("_mask"))
        .filter("_mask != 0")
    )
    # Materialize the masks so Spark knows their size: it broadcasts them if they are small, and
    # shuffles the batch only if they are large.
    duplicates_df, row_count = scratch.keep_counted(overlap_df)
    return duplicates_df if row_count else None
