"""Word-shingle set similarity: sketches to find candidate pairs, and exact verification."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowrelay.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_words,
    list_array,
    mix64,
    lengths_to_offsets,
    find_runs,
    to_list,
)

SIGNATURE_SCHEMA = "n_shingles long, digest binary, bands array<long>"

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 40


def compute_similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Sketch a set of hashes, following Dahlgaard, Knudsen and Thorup ("Fast similarity sketching").

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from
    the first round that fills it. After `size` such rounds, round `size + i` assigns all elements
    to bin i, so no bin stays empty. Two sketches match at a position with probability equal to
    their sets' Jaccard similarity, with Chernoff bounds as for independent MinHashes. A sketch
    costs only O(size log size + elements), because iteration stops once every bin is filled.
    """
    sketch = np.full(size, _EMPTY_BIN, np.uint64)
    rounds_per_batch = math.ceil(size * (math.log(size) + 1) / len(elements))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_RATIO_64)
        bins = (hashes >> _VALUE_BITS) * size >> (64 - _VALUE_BITS)
        if start + rounds_per_batch > size:
            bins = np.where(rounds < size, bins, rounds - size)
        hashes &= (1 << _VALUE_BITS) - 1
        hashes |= rounds << _VALUE_BITS
        np.minimum.at(sketch, bins.ravel().view(np.int64), hashes.ravel())
        if sketch.max() != _EMPTY_BIN:
            break
    return sketch


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words`
    has a single shingle of all its words; a text without words has none. The sketch uses enough
    LSH bands of `band_size` to keep the false negative rate at the threshold within
    `miss_probability`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_size: int = 8
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability lie between 0 and 1")
        if min(self.shingle_words, self.band_size) < 1:
            raise ValueError("shingle_words and band_size are positive")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.miss_probability, band_miss_rate))
            if band_miss_rate
            else 1
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for exact integer comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return the size, 128-bit digest and band keys of each shingle set (`SIGNATURE_SCHEMA`)."""
        shingle_sets = list(self._hashed_sets(texts))
        size = self.bands * self.band_size
        sketches = np.array(
            [compute_similarity_sketch(s, size) for s in shingle_sets if len(s)],
            np.uint64,
        )
        salted_hashes = mix64(
            sketches.reshape(-1, size)
            + np.arange(size, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        band_keys = salted_hashes.reshape(-1, self.band_size).sum(axis=1).view(np.int64)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "bands": list_array(
                lengths_to_offsets([self.bands * bool(len(s)) for s in shingle_sets]),
                band_keys,
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct shingle hashes of each text."""
        return pa.array(
            (s.view(np.int64) for s in self._hashed_sets(texts)), pa.list_(pa.int64())
        )

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        offsets, words = flatten_words(pc.ascii_lower(texts))
        encoded = words.cast(pa.binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, to_list(encoded.dictionary)), np.uint64
        )
        word_hashes = vocab_hashes[encoded.indices.to_numpy()]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            width = min(self.shingle_words, end - start)
            count = end - start - width + 1 if width else 0
            shingles = np.zeros(count, np.uint64)
            for offset in range(start, start + width):
                shingles *= GOLDEN_RATIO_64
                shingles += word_hashes[offset : offset + count]
            shingles.sort()
            yield shingles[find_runs(shingles)[0]]

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[n:] for n in range(min(self.shingle_words, len(words)))))
        )

    def linked_labels(
        self, labels: Sequence[int], texts: Sequence[bytes]
    ) -> list[set[int]]:
        """Return the sets of labels connected by matching texts, using exact shingle comparison.

        Texts with the same label are already connected. Comparison against a cluster stops at the
        first match, so a large group of near duplicates costs one comparison per text.
        """
        numerator, denominator = self.ratio
        shingle_sets = [self.shingles(text) for text in texts]
        clusters: list[tuple[set[int], list[tuple[int, int]]]] = []
        for label, size, mask in zip(
            labels, map(len, shingle_sets), _shared_element_bitmasks(shingle_sets)
        ):
            if denominator * mask.bit_count() < numerator * size:
                continue
            merged, unmatched = ({label}, [(size, mask)]), []
            for cluster in clusters:
                if label in cluster[0] or any(
                    (numerator + denominator) * (mask & other_mask).bit_count()
                    >= numerator * (size + other_size)
                    for other_size, other_mask in cluster[1]
                ):
                    smaller, merged = sorted((merged, cluster), key=lambda c: len(c[1]))
                    merged[0].update(smaller[0])
                    merged[1].extend(smaller[1])
                else:
                    unmatched.append(cluster)
            clusters = [merged, *unmatched]
        return [
            cluster_labels for cluster_labels, _ in clusters if len(cluster_labels) > 1
        ]


def _shared_element_bitmasks(sets: Sequence[set]) -> Iterator[int]:
    """Yield each set as a bitmask over the elements that appear in more than one set."""
    if len(sets) == 2:
        yield from [(1 << len(sets[0] & sets[1])) - 1] * 2
        return
    shared = [element for element, count in Counter(chain(*sets)).items() if count > 1]
    bit_positions = dict(zip(shared, range(1, len(shared) + 1)))
    for elements in sets:
        mask = np.zeros(len(shared) + 1, bool)
        mask[list(filter(None, map(bit_positions.get, elements)))] = True
        yield int.from_bytes(np.packbits(mask).tobytes())
