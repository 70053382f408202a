"""Write a corpus as a single stream of token ids in compact files that support random access.

A token directory contains:

- `tokens-<range>-<attempt>.dac`: the documents in one id range, as a sequence of *segments*.
- `index`: a Parquet table of the segments: `file`, `offset`, `length`, `start` and `n_tokens`.

A segment consists of `MAGIC`, the array count, the array lengths in bytes, and the arrays, each
padded to a multiple of eight bytes. The arrays hold the document ids, their null mask, the
documents' token offsets, and the parts of the directly addressable codes. Numbers are
little-endian, and header fields are 64-bit.

Each task attempt writes its own file, and only files listed in the index are read. Spark commits
the index, so a lost executor leaves at worst an orphaned file.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowrelay.files import Location
from rowrelay.llm import arrays
from rowrelay.llm.dac import Codes
from rowrelay.llm.documents import (
    DOC_KEY_COLUMNS,
    IdRanges,
    doc_key_columns,
    text_or_empty,
)
from rowrelay.llm.piece_cache import PieceCache, pack_ids
from rowrelay.llm.workers import prepare_workers, iter_rows
from rowrelay.scratch import Scratch

MAGIC = b"TOKDAC01"

_LOOKUP_BITS = 20
_SEPARATOR = "^"


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, wordwise: bool = False
) -> None:
    """Tokenize each `text`, append `end_id`, and write all token ids in `doc_id` order.

    `tokenizer_path` is a Hugging Face `tokenizers` file readable from the driver; no special
    tokens are added. Set `wordwise` if the tokenizer drops whitespace and never uses context across
    it: each distinct word is then encoded once, which is several times faster. `path` must not
    already contain token files, and must be on a file system accessible to both Spark and Arrow.

    Every row is written, including duplicates. Null text is treated as empty, null ids sort last,
    and texts with the same id are ordered by hash. Other columns are ignored.
    Empty text encodes to just `end_id`, no text is truncated, and empty input gives an empty index.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = Location(spark, path)
    if (folder / "index").exists():
        raise FileExistsError(f"{path} already holds token files")
    folder.make_folder()
    ranges = IdRanges.of(docs)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    segments = (
        docs.select(
            F.col("doc_id").cast("long"),
            *doc_key_columns(),
            text_or_empty().alias("text"),
        )
        .withColumn("range", ranges.number_of(F.col("doc")))
        .repartitionById(len(ranges), "range")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .select("range", "doc_id", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(
            partial(_write_range, folder.uri(), tokenizer_json, end_id, wordwise),
            "range long, file string, offset long, length long, start long, n_tokens long",
        )
    )
    with Scratch(spark) as scratch:
        segments = scratch.keep(segments)
        # The unpartitioned window sees one row per range, so at most `MAX_RANGES` rows.
        range_offsets = (
            segments.groupBy("range")
            .agg(F.expr("sum(n_tokens) AS size"))
            .selectExpr("range", "sum(size) OVER (ORDER BY range) - size AS base")
        )
        index = segments.join(F.broadcast(range_offsets), "range")
        index = index.selectExpr(
            "file", "offset", "length", "base + start AS start", "n_tokens"
        )
        index.write.parquet((folder / "index").path)


def read_tokens(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Read a token directory as one row per document: `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the stream. `ids` is an array or, if `raw` is set, a
    binary column of little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    index = spark.read.parquet(f"{path}/index").select(
        "file", "offset", "length", "start"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, index.select("file").distinct().count()
    )
    return index.repartition(num_partitions).mapInArrow(
        partial(_read_documents, Location(spark, path).uri(), raw),
        f"doc_id long, start long, n_tokens long, ids {'binary' if raw else 'array<int>'}",
    )


def lookup_tokens(positions: DataFrame, path: str) -> DataFrame:
    """Look up the token `id` at each stream `position`, dropping null or out-of-range positions."""
    spark = positions.sparkSession
    prepare_workers(spark)
    pages = (
        f"sequence(start >> {_LOOKUP_BITS}, (start + n_tokens - 1) >> {_LOOKUP_BITS})"
    )
    index = spark.read.parquet(f"{path}/index").selectExpr(
        "*", f"explode({pages}) AS page"
    )
    return (
        positions.selectExpr(
            "bigint(position)", f"bigint(position) >> {_LOOKUP_BITS} AS page"
        )
        .join(index, "page")
        .filter("position BETWEEN start AND start + n_tokens - 1")
        .sortWithinPartitions("position")
        .mapInArrow(
            partial(_lookup_partition, Location(spark, path).uri()),
            "position long, id long",
        )
    )


class Segment(NamedTuple):
    """A batch of documents: their ids, token offsets and encoded tokens."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: Codes

    def to_bytes(self) -> bytes:
        is_null = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        parts = [
            self.doc_ids.fill_null(0).to_numpy(),
            is_null,
            self.offsets,
            *self.tokens.parts(),
        ]
        header = np.array([len(parts), *(part.nbytes for part in parts)], "<i8")
        return MAGIC + b"".join(
            p.tobytes() + bytes(-p.nbytes % 8) for p in (header, *parts)
        )

    @classmethod
    def open(cls, uri: str, offset: int, length: int) -> "Segment":
        """Memory-map a local segment or fetch it from remote storage, without decoding tokens."""
        fs, path = FileSystem.from_uri(uri)
        is_local = isinstance(fs, LocalFileSystem)
        with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
            file.seek(offset)
            data = np.frombuffer(file.read_buffer(length), np.uint8)
        if len(data) < length or data[:8].tobytes() != MAGIC:
            raise ValueError(f"{uri} has no whole segment at byte {offset}")
        header_end = 16 + 8 * int(data[8:16].view("<i8")[0])
        sizes = data[16:header_end].view("<i8")
        starts = header_end + arrays.lengths_to_offsets(sizes + -sizes % 8)
        ids, is_null, offsets, *codes = (
            data[start : start + size] for start, size in zip(starts, sizes)
        )
        doc_ids = pa.array(ids.view("<i8"), mask=is_null.view(bool))
        return cls(doc_ids, offsets.view("<i8"), Codes.from_parts(codes))


class _Encoder:
    """Wrapper around a Hugging Face `Tokenizer` that takes and returns arrays."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(self._encode_words)

    def encode(self, texts: pa.Array, wordwise: bool) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `texts` and return the per-text offsets and flattened token ids."""
        if wordwise:
            word_offsets, words = arrays.flatten_words(texts)
            id_offsets, ids = self._cache.ids(words)
            return id_offsets[word_offsets], ids
        return self._encode_each(arrays.to_list(texts))

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library uses only this task's core.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_arrays = [np.array(encode([text])[0].ids, np.int32) for text in texts]
        return arrays.lengths_to_offsets(
            [len(ids) for ids in id_arrays]
        ), np.concatenate(id_arrays)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, appending a separator to each word and splitting the ids on it.

        If a word also produces the separator token, the separator count will not match, and the
        batch falls back to encoding each word individually.
        """
        _, separator_ids = self._encode_each([_SEPARATOR])
        encoded = [pa.array([], pa.large_binary())]
        for word_batch in batched(arrays.to_list(words.cast(pa.large_string())), 256):
            _, ids = self._encode_each([f" {_SEPARATOR} ".join([*word_batch, ""])])
            split_points = (
                np.flatnonzero(ids == separator_ids[0])
                if len(separator_ids) == 1
                else []
            )
            if len(split_points) == len(word_batch):
                offsets = np.append(0, split_points - np.arange(len(split_points)))
                encoded.append(pack_ids(offsets, np.delete(ids, split_points)))
            else:
                encoded.append(pack_ids(*self._encode_each(word_batch)))
        return pa.concat_arrays(encoded)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker process's shared encoder, so that its cache is reused across tasks."""
    return _Encoder(definition)


def _write_range(
    folder: str,
    tokenizer: str,
    end_id: int,
    wordwise: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a range to a new file, one segment per batch, and yield index rows after closing it."""
    batches = filter(len, batches)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    range_id = first_batch["range"][0].as_py()
    filename = f"tokens-{range_id:06d}-{uuid.uuid4().hex}.dac"
    fs, path = FileSystem.from_uri(f"{folder}/{filename}")
    index_rows, start = [], 0
    with fs.open_output_stream(path) as file:
        for batch in chain([first_batch], batches):
            offsets, ids = _get_encoder(tokenizer).encode(batch["text"], wordwise)
            tokens = Codes.encode(np.insert(ids, offsets[1:], end_id))
            content = Segment(
                batch["doc_id"], offsets + np.arange(len(offsets)), tokens
            ).to_bytes()
            location = {
                "range": range_id,
                "file": filename,
                "offset": file.tell(),
                "length": len(content),
            }
            index_rows.append(location | {"start": start, "n_tokens": len(tokens)})
            file.write(content)
            start += len(tokens)
    yield pa.RecordBatch.from_pylist(index_rows)


def _read_documents(
    folder: str, raw: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for filename, offset, length, start in iter_rows(batches):
        doc_ids, offsets, tokens = Segment.open(f"{folder}/{filename}", offset, length)
        if raw:
            ids = arrays.binary_array(4 * offsets, tokens.decode()).cast(pa.binary())
        else:
            ids = arrays.list_array(offsets, tokens.decode().view(np.int32))
        span_columns = {"start": start + offsets[:-1], "n_tokens": np.diff(offsets)}
        yield pa.record_batch({"doc_id": doc_ids, **span_columns, "ids": ids})


def _lookup_partition(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run_start, count in zip(*arrays.find_runs(batch["start"].to_numpy())):
            (index_row,) = batch.slice(run_start, 1).to_pylist()
            segment = Segment.open(
                f"{folder}/{index_row['file']}",
                index_row["offset"],
                index_row["length"],
            )
            positions = batch["position"].slice(run_start, count).to_numpy()
            ids = segment.tokens.at(positions - index_row["start"])
            yield pa.record_batch({"position": positions, "id": ids.astype(np.int64)})
