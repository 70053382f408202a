"""NumPy and Arrow helpers for ragged arrays, stored as a flat buffer plus offsets."""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    indices = (starts + lengths - lengths.cumsum()).repeat(lengths)
    indices += np.arange(len(indices))
    return indices


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def to_list(values: pa.Array) -> list:
    """Like `to_pylist` for strings, bytes and numbers without nulls, but several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


def list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def scatter_arrays(*parts: tuple[np.ndarray, pa.Array]) -> pa.Array:
    """Scatter (indices, values) pairs into one array. Each index must appear exactly once."""
    target_indices = np.concatenate([indices for indices, _ in parts])
    source_indices = np.empty(len(target_indices), np.int64)
    source_indices[target_indices] = np.arange(len(target_indices))
    return pa.concat_arrays([values for _, values in parts]).take(source_indices)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and elements of a list array, treating nulls as empty."""
    return (
        lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def flatten_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace and return the offsets and non-empty words."""
    offsets, words = flatten_lists(pc.ascii_split_whitespace(texts))
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    if is_non_empty.all():
        return offsets, words
    return lengths_to_offsets(is_non_empty)[offsets], words.filter(is_non_empty)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def for_each_code_point(test: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a lookup table by applying an Arrow string function to every Unicode code point."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(
        str(all_code_points.data, "utf-32-le", "replace").encode(), np.uint8
    )
    characters = binary_array(
        np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)), data
    )
    return test(characters.cast(pa.large_string())).to_numpy(zero_copy_only=False)
