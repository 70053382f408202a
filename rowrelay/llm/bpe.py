"""Byte-level BPE encoding and decoding using the merge ranks in a .tiktoken file."""

import base64
import heapq
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.llm import arrays
from rowrelay.llm.documents import (
    pack_rows,
    repartition_small_input,
    unpack_rows,
    text_or_empty,
)
from rowrelay.llm.piece_cache import PieceCache, pack_ids
from rowrelay.llm.pretokenizer import piece_offsets
from rowrelay.llm.workers import prepare_workers, release_memory, iter_batch_slices

OUTPUTS = {"ids": "array<int>", "offsets": "array<int>", "decoded": "binary"}

_CACHE_BYTES = 128 << 10
_LONG_PIECE_THRESHOLD = 64
_NO_MERGE = (1 << 31) - 1


def encode_texts(
    docs: DataFrame, ranks_path: str, outputs: Sequence[str] = ("ids",)
) -> DataFrame:
    """Tokenise `text` and add the columns requested in `outputs`.

    - `ids`: the token ids. Special tokens are not supported and are encoded as ordinary text.
    - `offsets`: the starting byte offset of each token, for mapping token spans back to the text.
    - `decoded`: the bytes that the ids decode to, for a round-trip check without a second pass.

    Null text is treated as empty, and invalid UTF-8 becomes U+FFFD. Rows are encoded independently,
    without a shuffle. Other columns pass through unless an output column has the same name.
    `ranks_path` only needs to be readable on the driver. Empty text has no ids, text is never
    truncated, duplicate rows are each encoded, and empty input gives empty output.
    """
    prepare_workers(docs.sparkSession)
    rank_file = Path(ranks_path).read_bytes()

    @F.arrow_udf(", ".join(f"{name} {OUTPUTS[name]}" for name in outputs))
    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(rank_file)
        ids = codec.encode(texts)
        output_builders = {
            "ids": lambda x: x,
            "offsets": codec.offsets,
            "decoded": codec.decode,
        }
        fields = [output_builders[name](ids) for name in outputs]
        release_memory()
        return pa.StructArray.from_arrays(fields, list(outputs))

    encoded_df = pack_rows(
        repartition_small_input(docs),
        encode(F.make_valid_utf8(text_or_empty())).alias("encoded"),
    )
    return unpack_rows(encoded_df, **{name: F.col("encoded")[name] for name in outputs})


def decode_ids(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. A null array is empty; an unknown id raises."""
    prepare_workers(df.sparkSession)
    rank_file = Path(ranks_path).read_bytes()
    decode_udf = F.arrow_udf(lambda ids: _get_codec(rank_file).decode(ids), "binary")
    return df.withColumn("decoded", decode_udf("ids"))


class BytePairCodec:
    """Byte-level BPE codec in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_id.get, range(max(token_by_id) + 1)), pa.large_binary()
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])
        self._cache = PieceCache(self._encode_pieces)

    @classmethod
    def parse(cls, rank_file: bytes) -> "BytePairCodec":
        """Build a codec from lines of the form `<base64 token> <rank>`."""
        lines = filter(None, map(bytes.split, rank_file.splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        text_offsets, data = arrays.flatten_bytes(texts)
        piece_ends = [
            piece_offsets(*arrays.flatten_bytes(texts[batch_slice]))[1:]
            + text_offsets[batch_slice.start]
            for batch_slice in iter_batch_slices(texts, _CACHE_BYTES)
        ]
        boundaries = np.concatenate([[0], *piece_ends])
        id_offsets, ids = self._cache.ids(arrays.binary_array(boundaries, data))
        return arrays.list_array(id_offsets[boundaries.searchsorted(text_offsets)], ids)

    def decode(self, ids: pa.Array) -> pa.Array:
        list_offsets, byte_offsets, data = self._spell(ids)
        return arrays.binary_array(byte_offsets[list_offsets], data).cast(pa.binary())

    def offsets(self, ids: pa.Array) -> pa.ListArray:
        list_offsets, byte_offsets, _ = self._spell(ids)
        text_starts = byte_offsets[list_offsets[:-1]].repeat(np.diff(list_offsets))
        return arrays.list_array(
            list_offsets, (byte_offsets[:-1] - text_starts).astype(np.int32)
        )

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        list_offsets, flat_ids = arrays.flatten_lists(ids)
        tokens = self._tokens.take(flat_ids)
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        return list_offsets, *arrays.flatten_bytes(tokens)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_token = pc.is_in(pieces, self._tokens).to_numpy(zero_copy_only=False)
        is_unbatched = is_token | (
            pc.binary_length(pieces).to_numpy() > _LONG_PIECE_THRESHOLD
        )
        unbatched_ids = map(
            self._merge_one, arrays.to_list(pieces.filter(is_unbatched))
        )
        return arrays.scatter_arrays(
            (np.flatnonzero(is_unbatched), pa.array(unbatched_ids, pa.large_binary())),
            (
                np.flatnonzero(~is_unbatched),
                self._merge_together(pieces.filter(~is_unbatched)),
            ),
        )

    def _merge_together(self, pieces: pa.Array) -> pa.Array:
        """Run vectorised BPE: each iteration merges every piece's leftmost lowest-rank pair."""
        offsets, data = arrays.flatten_bytes(pieces)
        ids = self._byte_ids[data]
        piece_indices = np.arange(len(pieces)).repeat(np.diff(offsets))
        keep_mask = np.ones(len(ids), bool)
        active_indices = np.arange(len(ids))
        while len(active_indices):
            starts, counts = arrays.find_runs(piece_indices[active_indices])
            active_ids = ids[active_indices]
            merged_ids = self._merged[
                self._pairs.get_indexer(active_ids << 32 | np.roll(active_ids, -1))
            ]
            merged_ids[starts + counts - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                merged_ids << 32 | np.arange(len(active_indices)), starts
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            left = best_merges[has_merge] & 0xFFFFFFFF
            ids[active_indices[left]], keep_mask[active_indices[left + 1]] = (
                merged_ids[left],
                False,
            )
            active_indices = active_indices[
                has_merge.repeat(counts) & keep_mask[active_indices]
            ]
        return pack_ids(arrays.lengths_to_offsets(keep_mask)[offsets], ids[keep_mask])

    def _merge_one(self, piece: bytes) -> bytes:
        """Run BPE on one piece with a heap; vectorising a long piece costs an iteration per byte."""
        if piece in self._ranks:
            return np.int32(self._ranks[piece]).tobytes()
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = end_by_start.get(start)
            if end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), end)
                push_candidate(start, end_by_start.get(end))
        return np.array(
            [self._ranks[piece[a:b]] for a, b in end_by_start.items()], np.int32
        ).tobytes()


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> BytePairCodec:
    """Return the worker process's shared codec, so its piece cache is reused across tasks."""
    return BytePairCodec.parse(rank_file)
