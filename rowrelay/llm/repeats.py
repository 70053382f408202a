"""Deduplicate exact substrings across a corpus using suffix arrays of bounded size.

A *window* is a substring of `length` bytes. A single suffix array over the corpus would make equal
windows adjacent, but would not fit in one task. The corpus is therefore first partitioned into
small buckets such that equal windows always share a bucket:

1. A window's *anchor* (minimizer) is the minimum hash of its substrings of a fixed, shorter length.
   Equal windows have equal anchors, and adjacent windows usually share one.
2. A window with a unique anchor cannot be a duplicate. The rest are bucketed by their anchor's
   first occurrence (the `home` column), so that a copied passage is shuffled as a unit.
3. A suffix array is built per bucket to identify duplicate windows by exact byte comparison.
4. A bucket too large for one array, such as a passage found in a third of all documents, is split
   across several. The first occurrences from each array are then deduplicated by a 128-bit digest.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rowrelay.llm import sharing
from rowrelay.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from rowrelay.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    doc_key_columns,
    let,
    pack_rows,
    repartition_small_input,
    unpack_rows,
    text_or_empty,
    join_doc_attributes,
)
from rowrelay.llm.suffix_array import build_suffix_arrays
from rowrelay.llm.workers import (
    prepare_workers,
    release_memory,
    iter_batch_slices,
    iter_rows,
)
from rowrelay.operators.skew import salted_join
from rowrelay.scratch import Scratch, release_shuffles

ANCHOR_BYTES = 32
# First occurrences in the same document block of this size share a `home` bucket.
HOME_BYTES = 1024
# Maximum windows per passage, then soft size limits for one suffix array and for a batch of them.
PASSAGE_WINDOWS = 4096
ARRAY_BYTES = 32 << 10
BATCH_BYTES = 2 << 20

_CACHE_BYTES = 64 << 10
_ANCHOR_SCHEMA = "anchor long, doc long, variant int, start int, end int"
_MATCH_RESULT_TYPE = pa.struct(
    dict(doc="int64", variant="int32", start="int32", end="int32", undecided="binary")
)


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Add `removed`, the maximal duplicate byte spans [start, end), and `kept`, the remaining bytes.

    A byte of the UTF-8 text is removed if a window covering it also occurs earlier, either in a
    document with a smaller `doc_id` or in the same document. Windows never cross documents, may
    overlap their earlier occurrence, and are all matched against the original input.

    Every row is returned. Null text is treated as empty and null ids sort last. Rows with the same
    id and text count as one document and get the same result; different texts with the same id are
    ordered by hash. Other columns pass through unless their name matches an added column.
    Texts are searched in full regardless of length. Empty input produces an empty result.
    """
    annotated_df = _with_removed_spans(docs, length)
    remaining_text = let(_row_bytes(), lambda data: _without(data, F.col("removed")))
    return unpack_rows(
        annotated_df, removed=F.col("removed"), kept=remaining_text.cast("binary")
    )


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, keeping partially covered characters.

    Documents that lose all their words are dropped. All others are retained, including those with
    null text. The `n_chars` column is recomputed if present.
    """
    has_duplicates = F.size("removed") > 0
    deduped_text = let(
        _row_bytes(),
        lambda data: _without(
            data, F.transform("removed", lambda s: _trim_to_char_boundaries(data, s))
        ),
    )
    text = F.when(has_duplicates, deduped_text).otherwise(F.col("row.text"))
    # explode() blocks predicate pushdown, which would evaluate the span removal twice per row.
    deduped_df = _with_removed_spans(docs, length).select(
        "*", F.explode(F.array(text)).alias("text")
    )
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpack_rows(
        deduped_df.where(~has_duplicates | F.col("text").rlike(WORD_PATTERN)), **updates
    )


def _with_removed_spans(docs: DataFrame, length: int) -> DataFrame:
    if length < 8:
        raise ValueError("a repeat has 8 bytes at least")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        *doc_key_columns(), text_or_empty().cast("binary").alias("data")
    )
    with Scratch(spark) as scratch:
        passages = scratch.keep(
            _find_candidate_passages(repartition_small_input(texts), length)
        )
        release_shuffles(spark)
        matches = scratch.keep(_match_passages(passages, texts, length, scratch))
        release_shuffles(spark)
        confirmed_df = matches.where("undecided IS NULL").drop("undecided")
        windows = confirmed_df.unionByName(
            _find_repeats_across_arrays(matches, length, scratch)
        )
        merged_df = _merge_spans(
            windows.withColumn("end", F.col("end") + (length - 1)), DOC_KEY_COLUMNS
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        spans = Scratch(spark).keep(
            merged_df.groupBy(*DOC_KEY_COLUMNS).agg(sorted_spans.alias("removed"))
        )
    release_shuffles(spark)
    annotated_df = join_doc_attributes(
        pack_rows(docs, *doc_key_columns()), spans, "left"
    )
    return annotated_df.select("row", F.coalesce("removed", F.array()).alias("removed"))


def _find_candidate_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return spans [start, end) of candidate duplicate windows, each with its `home` bucket."""

    def extract_anchors(df: DataFrame) -> DataFrame:
        # Overflow collisions are harmless: the positions just share a bucket.
        bucket_id = F.expr(f"shiftleft(doc, 20) ^ (start div {HOME_BYTES})")
        return df.mapInArrow(
            partial(_emit_anchor_rows, length), _ANCHOR_SCHEMA
        ).withColumn("home", bucket_id)

    candidates = sharing.filter_duplicate_keys(
        texts, extract_anchors, key="anchor", label="home"
    )
    return (
        _merge_spans(candidates, [*DOC_KEY_COLUMNS, "home"])
        .withColumn(
            "start", F.expr(f"explode(sequence(start, end - 1, {PASSAGE_WINDOWS}))")
        )
        .withColumn("end", F.expr(f"least(end, start + {PASSAGE_WINDOWS})"))
    )


def _match_passages(
    passages: DataFrame, texts: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Return spans of duplicate windows, plus the spans and bytes that need a cross-array check."""
    size = F.col("end") - F.col("start") + (length - 1)
    bucket_sizes = scratch.keep(
        passages.groupBy("home").agg(F.sum(size).alias("bytes"))
    )
    num_arrays = F.ceil(F.col("bytes") / ARRAY_BYTES)
    route = F.struct(
        (F.col("bytes") / num_arrays).cast("int").alias("array_bytes"),
        "home",
        F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), num_arrays).alias("part"),
        "start",
        (num_arrays > 1).alias("dealt"),
        size.alias("size"),
    )
    routes = (
        salted_join(passages, bucket_sizes, ["home"])
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_list(route).alias("routes"))
    )
    routes_with_data = let(
        F.col("data"),
        lambda data: F.transform(
            "routes",
            lambda r: r.withField("data", F.substring(data, r.start + 1, r.size)),
        ),
    )
    return (
        join_doc_attributes(texts, routes)
        .select(*DOC_KEY_COLUMNS, F.inline(routes_with_data))
        .repartition("home", "part")
        .sortWithinPartitions("array_bytes", "home", "part", *DOC_KEY_COLUMNS, "start")
        .select(*_Passage._fields)
        .mapInArrow(
            partial(_emit_match_results, length), from_arrow_type(_MATCH_RESULT_TYPE)
        )
    )


def _find_repeats_across_arrays(
    matches: DataFrame, length: int, scratch: Scratch
) -> DataFrame:
    """Find cross-array duplicates, matching whole spans first so only distinct ones are exploded."""
    undecided_df = matches.where("undecided IS NOT NULL")
    duplicate_spans = scratch.keep(_find_duplicate_spans(undecided_df))
    windows = (
        undecided_df.join(duplicate_spans, [*DOC_KEY_COLUMNS, "start"], "left_anti")
        .withColumn("at", F.expr("explode(sequence(0, end - start - 1))"))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "start + at AS start",
            "start + at + 1 AS end",
            f"substring(undecided, at + 1, {length}) AS undecided",
        )
    )
    return duplicate_spans.unionByName(_find_duplicate_spans(windows))


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans [start, end) whose `undecided` bytes match an earlier span's."""
    hashed_df = spans.selectExpr(
        *DOC_KEY_COLUMNS,
        "start",
        "end",
        "xxhash64(undecided) AS high",
        "xxhash64(1, undecided) AS low",
    )
    position = F.struct(*DOC_KEY_COLUMNS, "start")
    first_occurrences = hashed_df.groupBy("high", "low").agg(
        F.min(position).alias("first"), F.expr("count(*) n")
    )
    return (
        salted_join(hashed_df, first_occurrences.where("n > 1"), ["high", "low"])
        .where(position > F.col("first"))
        .select(*DOC_KEY_COLUMNS, "start", "end")
    )


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge adjacent or overlapping spans [start, end) per key. Assumes no spans are nested."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    merged_start = F.when(
        F.lag("end", 1, -1).over(window_spec) < F.col("start"), F.col("start")
    )
    running_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("opening", merged_start)
        .withColumn("opening", F.max("opening").over(running_window))
        .groupBy(*keys, F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def _row_bytes() -> Column:
    return F.coalesce(F.col("row.text"), F.lit("")).cast("binary")


def _without(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted `spans`, as a string that may not be valid UTF-8."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
    )
    return F.array_join(gaps, "")


def _trim_to_char_boundaries(data: Column, span: Column) -> Column:
    def find_boundary(offset: Column, step: int) -> Column:
        candidates = F.array(*(offset + step * distance for distance in range(4)))
        return F.filter(
            candidates, lambda p: ~F.substring(data, p + 1, 1).between(b"\x80", b"\xbf")
        )[0]

    return F.struct(
        find_boundary(span.start, 1).alias("start"),
        find_boundary(span.end, -1).alias("end"),
    )


def _emit_anchor_rows(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchor_runs = []
        for batch_slice in iter_batch_slices(batch["data"], _CACHE_BYTES):
            offsets, data = flatten_bytes(batch["data"][batch_slice])
            if len(data) >= length:
                text_indices, *columns = _find_anchor_runs(offsets, data, length)
                anchor_runs.append((text_indices + batch_slice.start, *columns))
        if anchor_runs:
            text_indices, anchors, starts, ends = map(np.concatenate, zip(*anchor_runs))
            yield pa.record_batch(
                {
                    "anchor": anchors.view(np.int64),
                    **{
                        name: batch[name].take(text_indices) for name in DOC_KEY_COLUMNS
                    },
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                }
            )


def _find_anchor_runs(
    offsets: np.ndarray, data: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, anchor, start and end of each run of windows sharing an anchor."""
    hashes, anchors = _compute_hashes_and_anchors(data, length)
    stops = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.not_equal(anchors[1:], anchors[:-1], out=is_boundary[1 : len(anchors)])
    is_boundary[offsets] = is_boundary[stops] = True
    # A run that extends past its anchor contains that substring again, as in short-period text.
    # Split it once at that point so the anchor is detected as a duplicate.
    split_points = np.flatnonzero(hashes[: len(anchors)] == anchors) + 1
    split_points = split_points[~is_boundary[split_points]]
    is_boundary[
        split_points[find_runs(is_boundary.nonzero()[0].searchsorted(split_points))[0]]
    ] = True

    boundaries = is_boundary.nonzero()[0]
    text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < stops[text_indices]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    return (
        text_indices,
        anchors[starts],
        starts - offsets[text_indices],
        ends - offsets[text_indices],
    )


def _compute_hashes_and_anchors(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the short-substring hash and the window anchor at each position by doubling."""
    hashes = _sliding_window_view(data, "<u8") * GOLDEN_RATIO_64
    width = 8
    while 2 * width <= min(ANCHOR_BYTES, length // 2):
        mixed = hashes[:-width] >> 29
        mixed ^= hashes[:-width]
        mixed *= GOLDEN_RATIO_64
        mixed += hashes[width:]
        hashes, width = mixed, 2 * width
    min_hashes = hashes
    num_covered = 1
    num_substrings = length - width + 1
    while num_covered < num_substrings:
        step = min(num_covered, num_substrings - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step
    return hashes, min_hashes


def _sliding_window_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `data` with one `dtype` value starting at each byte."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


class _Passage(NamedTuple):
    home: int
    part: int
    doc: int
    variant: int
    start: int
    dealt: bool
    data: bytes


def _emit_match_results(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in batched(_match_partition(length, batches), 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _MATCH_RESULT_TYPE))
    release_memory()


def _match_partition(length: int, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Match groups in batches. Input is sorted by group size so a batch's arrays finish together."""
    passages = (_Passage(*row) for row, _ in groupby(iter_rows(batches)))
    groups, buffered_bytes = [], 0
    for _, group in groupby(passages, key=lambda passage: (passage.home, passage.part)):
        # An exact copy of an earlier passage is entirely duplicate, so omit it from the suffix array.
        distinct = {}
        for passage in group:
            if distinct.setdefault(passage.data, passage) is not passage:
                end = passage.start + len(passage.data) - length + 1
                yield passage.doc, passage.variant, passage.start, end, None
        groups.append(list(distinct.values()))
        buffered_bytes += sum(map(len, distinct))
        if buffered_bytes >= BATCH_BYTES:
            yield from _match_groups(groups, length)
            groups, buffered_bytes = [], 0
    if groups:
        yield from _match_groups(groups, length)


def _match_groups(groups: list[list[_Passage]], length: int) -> Iterator[tuple]:
    passages = [passage for group in groups for passage in group]
    data = b"".join(passage.data for passage in passages)
    offsets = lengths_to_offsets([len(passage.data) for passage in passages])
    group_offsets = offsets[lengths_to_offsets([len(group) for group in groups])]
    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    is_first = _mark_first_occurrences(
        np.frombuffer(data, np.uint8), group_offsets, is_window, length
    )

    starts, counts = find_runs(is_window.view(np.int8) + is_first)
    passage_indices = offsets.searchsorted(starts, "right") - 1
    for pos, count, passage_index in zip(
        starts.tolist(), counts.tolist(), passage_indices.tolist()
    ):
        passage = passages[passage_index]
        if is_window[pos] and (passage.dealt or not is_first[pos]):
            start = passage.start + pos - int(offsets[passage_index])
            undecided = data[pos : pos + count + length - 1] if is_first[pos] else None
            yield passage.doc, passage.variant, start, start + count, undecided


def _mark_first_occurrences(
    data: np.ndarray, group_offsets: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Mark the first occurrence of each window. Equal windows are adjacent in the suffix array."""
    suffix_array = build_suffix_arrays(data, group_offsets)
    suffix_array = suffix_array[is_window[suffix_array]]
    windows = _sliding_window_view(data, f"S{length}")
    is_run_start = np.ones(len(suffix_array), bool)
    for start in range(1, len(suffix_array), PASSAGE_WINDOWS):
        chunk = windows[suffix_array[start - 1 : start + PASSAGE_WINDOWS]]
        is_run_start[start : start + PASSAGE_WINDOWS] = chunk[1:] != chunk[:-1]
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array, is_run_start.nonzero()[0])] = True
    return is_first
