"""Cache token ids so that repeated pieces of text are encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowrelay.llm.arrays import binary_array, flatten_bytes, scatter_arrays

_ENTRY_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})


def pack_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.LargeBinaryArray:
    """Pack the ids between consecutive offsets as int32 bytes, the cache's storage format."""
    return binary_array(4 * offsets, ids.astype(np.int32))


class PieceCache:
    """Caches the results of `encode`, which maps binary pieces to ids in `pack_ids` format.

    Entries are stored in Arrow arrays of up to `max_bytes` in total. A lookup scans them and probes
    a small hash table of the batch's distinct pieces. Frequent pieces tend to appear early, so a
    full cache evicts its newer half. This needs no bookkeeping on a hit and leaves room for
    vocabulary drift.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 80 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._batches: list[pa.RecordBatch] = []

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and token ids of all `pieces`, encoding any cache misses."""
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.cast(pa.large_binary())
        cached = pa.Table.from_batches(self._batches, _ENTRY_SCHEMA)
        match_indices = pc.index_in(cached["piece"], distinct_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_pieces)), hit_indices)
        new_pieces = distinct_pieces.take(miss_indices)
        new_ids = self._encode(new_pieces)
        self._remember(pa.record_batch([new_pieces, new_ids], _ENTRY_SCHEMA))

        cached_ids = cached["ids"].filter(match_indices.is_valid()).combine_chunks()
        distinct_piece_ids = scatter_arrays(
            (hit_indices, cached_ids), (miss_indices, new_ids)
        )
        offsets, data = flatten_bytes(distinct_piece_ids.take(dict_encoded.indices))
        return offsets // 4, data.view(np.int32)

    def _remember(self, entries: pa.RecordBatch) -> None:
        # Coalesce small batches, since each batch adds a call to every later lookup.
        if self._batches and self._batches[-1].nbytes < self._max_bytes // 256:
            entries = pa.concat_batches([self._batches.pop(), entries])
        self._batches.append(entries)
        cumulative_bytes = np.cumsum([batch.nbytes for batch in self._batches])
        if cumulative_bytes[-1] > self._max_bytes:
            del self._batches[
                cumulative_bytes.searchsorted(self._max_bytes // 2, "right") :
            ]
