"""Directly addressable codes (Brisaboa, Ladra and Navarro) for unsigned 32-bit integers.

Level 0 stores the low-order bits of every value. A continuation bitmap marks values with more
bits, whose next chunks are stored in level 1 in the same order, and so on. A value's index in the
next level is the number of set bits before its own, which a rank directory provides in constant
time. Small values therefore use few bits, and random access needs no decoding of adjacent values.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from rowrelay.llm.arrays import lengths_to_offsets

MAX_WIDTH = 16
# Block size in 64-bit words. The rank directory stores the number of set bits before each block.
BLOCK_WORDS = 8


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.width
        words = np.ndarray(len(self.chunks) - 3, "<u4", self.chunks, strides=(1,))[
            bit_offsets >> 3
        ]
        return words >> (bit_offsets & 7).astype(np.uint32) & (1 << self.width) - 1

    def all_chunks(self) -> np.ndarray:
        """Unpack all chunks using strided reads, since every eight chunks occupy `width` bytes."""
        chunks = np.empty((-(-self.count // 8), 8), np.uint32)
        for column in range(8):
            byte_offset, bit_offset = divmod(column * self.width, 8)
            words = np.ndarray(
                len(chunks), "<u4", self.chunks, byte_offset, (self.width,)
            )
            chunks[:, column] = words >> bit_offset & (1 << self.width) - 1
        return chunks.ravel()[: self.count]

    def continues(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, offsets = np.divmod(positions, 64 * BLOCK_WORDS)
        prefix_bits = np.clip(
            offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.bitmap.reshape(-1, BLOCK_WORDS)[block] << 64 - prefix_bits
        return self.directory[block] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )


@dataclass(frozen=True)
class Codes:
    """An encoded integer sequence. Its arrays may be views of a memory-mapped file."""

    levels: tuple[_Level, ...]

    @classmethod
    def encode(cls, values: np.ndarray) -> "Codes":
        """Encode `values` using the chunk widths that minimize the encoded size."""
        values, levels = values.astype(np.uint32), []
        widths = _find_optimal_widths(values)
        for level_number, width in enumerate(widths, 1):
            high_bits = values >> width
            has_more = (
                high_bits != 0 if level_number < len(widths) else np.zeros(0, bool)
            )
            bitmap = np.packbits(has_more, bitorder="little")
            bitmap = np.pad(bitmap, (0, -len(bitmap) % (8 * BLOCK_WORDS))).view("<u8")
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, BLOCK_WORDS).sum(axis=1)
            )
            directory = lengths_to_offsets(block_popcounts)[:-1].astype("<u4")
            chunks = _pack_bits(values & (1 << width) - 1, width)
            levels.append(_Level(width, len(values), chunks, bitmap, directory))
            values = high_bits.take(np.flatnonzero(has_more))
        return cls(tuple(levels))

    def parts(self) -> Iterator[np.ndarray]:
        """Yield four arrays per level: a (width, count) header, chunks, bitmap and directory."""
        for level in self.levels:
            header = np.array([level.width, level.count], "<i8")
            yield from (header, level.chunks, level.bitmap, level.directory)

    @classmethod
    def from_parts(cls, parts: list[np.ndarray]) -> "Codes":
        """Rebuild the sequence from the raw bytes of the `parts()` arrays, without copying."""
        return cls(
            tuple(
                _Level(
                    *header.view("<i8").tolist(),
                    chunks,
                    bitmap.view("<u8"),
                    ranks.view("<u4")
                )
                for header, chunks, bitmap, ranks in zip(*[iter(parts)] * 4)
            )
        )

    def __len__(self) -> int:
        return self.levels[0].count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions`, reading only a few words per value in each level."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError("position out of range")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self.levels[-1]:
                has_more = level.continues(indices)
                pending = pending[has_more]
                indices = level.rank(indices[has_more])
                shift += level.width
        return values

    def decode(self) -> np.ndarray:
        """Decode all values. Sequential decoding needs no rank lookups."""
        values = self.levels[-1].all_chunks()
        for level in reversed(self.levels[:-1]):
            bits = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.count, bitorder="little"
            )
            high_bits, values = values, level.all_chunks()
            values[np.flatnonzero(bits.view(bool))] |= high_bits << level.width
        return values


def _find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    counts_by_offset = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    flag_bits = 1 + 32 / (64 * BLOCK_WORDS)

    @cache
    def minimize_cost(offset: int) -> tuple[float, tuple[int, ...]]:
        if offset == max_bits:
            return 0, ()
        candidates = []
        for width in range(1, min(MAX_WIDTH, max_bits - offset) + 1):
            total_bits, widths = minimize_cost(offset + width)
            total_bits += counts_by_offset[offset] * (
                width + (flag_bits if widths else 0)
            )
            candidates.append((total_bits, (width, *widths)))
        return min(candidates)

    return minimize_cost(0)[1]


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Pack `width`-bit chunks in little-endian order, adding four padding bytes for word reads."""
    groups = np.pad(chunks, (0, -len(chunks) % 8)).reshape(-1, 4)
    words = np.zeros(len(groups), "<u8")
    for column in range(4):
        words |= groups[:, column].astype(np.uint64) << column * width
    words[::2] |= words[1::2] << 4 * width
    words[1::2] >>= 64 - 4 * width
    return np.pad(words.view(np.uint8).reshape(-1, 16)[:, :width].ravel(), (0, 4))
