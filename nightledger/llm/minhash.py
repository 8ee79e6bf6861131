"""Shingle sets and MinHash signatures, using one-permutation hashing with optimal densification.

Each shingle is hashed once into one of the signature's bins, and each bin keeps its minimum hash.
An empty bin copies the first non-empty bin in its own random probe order (Shrivastava, 2017), so
two sets match in any given bin with probability equal to their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    binary_array,
    changes,
    list_array,
    mix,
    lengths_to_offsets,
    parent_indices,
    struct_array,
)
from nightledger.llm.texts import Texts, shingles

SIGNATURE_SCHEMA = "size long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class MinHash:
    """MinHash signature generator with configurable shingle length and LSH banding.

    With the defaults, the probability that two sets share no band is about 5e-6 at similarity 0.75
    and about 5e-8 at similarity 0.8.
    """

    shingle_words: int = 5
    bands: int = 32
    bins_per_band: int = 4

    def shingle_sets(self, column: pa.Array) -> pa.Array:
        """Return each text's sorted, distinct 64-bit shingle hashes, packed into a binary value."""
        return binary_array(*self._distinct_shingles(column))

    def signatures(self, column: pa.Array) -> pa.Array:
        """Return each text's shingle set ``size``, 128-bit set ``digest`` and LSH ``buckets``."""
        hashes, offsets = self._distinct_shingles(column)
        sizes = np.diff(offsets)
        num_bins = self.bands * self.bins_per_band
        row = parent_indices(sizes)
        empty_sentinel = np.iinfo(np.uint64).max
        min_hashes = np.full((len(sizes), num_bins), empty_sentinel)
        np.minimum.at(
            min_hashes.ravel(),
            row * num_bins + (hashes.astype(np.uint32) % num_bins),
            hashes,
        )
        dense = _densify(min_hashes, filled=min_hashes != empty_sentinel).reshape(
            -1, self.bins_per_band, self.bands
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for bin_index in range(self.bins_per_band):
            buckets = mix(buckets) + dense[:, bin_index]
        digests = np.zeros((len(sizes), 2), np.uint64)
        np.add.at(digests.ravel(), 2 * row, hashes)
        np.add.at(digests.ravel(), 2 * row + 1, mix(hashes))
        row_offsets = np.arange(len(sizes) + 1)
        return struct_array(
            size=sizes,
            digest=binary_array(digests.ravel(), 2 * row_offsets),
            buckets=list_array(
                buckets.ravel().view(np.int64), self.bands * row_offsets
            ),
        )

    def _distinct_shingles(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = shingles(
            Texts.of(column).ascii_lower().words(), self.shingle_words
        )
        for start, end in zip(offsets, offsets[1:]):
            hashes[start:end].sort()
        is_new = np.append(changes(hashes), True)
        is_new[offsets] = True
        return hashes[is_new[:-1]], lengths_to_offsets(is_new)[offsets]


def unpack_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack shingle sets into a flat array of hashes and the offsets of each set."""
    packed = Texts.of(column)
    return packed.data.copy().view(np.uint64), packed.offsets // 8


def common_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of packed shingle sets."""
    intersection_sizes = []
    for left_set, right_set in zip(left.to_pylist(), right.to_pylist(), strict=True):
        merged = np.sort(np.frombuffer(left_set + right_set, np.uint64), kind="stable")
        intersection_sizes.append(np.count_nonzero(merged[1:] == merged[:-1]))
    return pa.array(intersection_sizes, pa.int64())


def _densify(min_hashes: np.ndarray, filled: np.ndarray) -> np.ndarray:
    num_bins = min_hashes.shape[1]
    probe_order = np.argsort(
        mix(np.arange(num_bins * num_bins)).reshape(num_bins, num_bins), axis=0
    )
    dense = min_hashes.copy()
    rows, empty_bins = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for probe in probe_order:
        if not len(rows):
            break
        dense[rows, empty_bins] = min_hashes[rows, probe[empty_bins]]
        still_empty = ~filled[rows, probe[empty_bins]]
        rows = rows[still_empty]
        empty_bins = empty_bins[still_empty]
    return dense
