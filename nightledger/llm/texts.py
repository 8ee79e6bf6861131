"""Arrow text columns as flat bytes, and the words and shingles in them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    hash_slices,
    mix,
    lengths_to_offsets,
    batch_slices,
)

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Working arrays are tens of times larger than their text, so tasks take this much text at a time.
BATCH_BYTES = 1 << 20
_ROW_OVERHEAD = 64


@dataclass(frozen=True)
class Slices:
    """Pieces of texts. Those of text ``i`` are numbers ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.lengths)


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of several texts, end to end. A null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def ascii_lower(self) -> Texts:
        """The texts with A to Z in lower case."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data | (is_upper.view(np.uint8) * np.uint8(32)), self.offsets)

    def words(self) -> Slices:
        """The matches of ``WORD_PATTERN``."""
        return self.runs((self.data != 0x20) & (self.data - np.uint8(0x09) > 4))

    def lines(self) -> Slices:
        """The lines that are not empty."""
        return self.runs(self.data != ord("\n"))

    def runs(self, inside: np.ndarray) -> Slices:
        """The maximal runs of marked bytes within each text."""
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[self.offsets] = False
        starts = np.flatnonzero(inside > joined[:-1])
        ends = np.flatnonzero(inside > joined[1:]) + 1
        return Slices(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )


def shingles(words: Slices, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``width`` consecutive words, and the offsets of each text's hashes.

    A text with fewer words has their whole sequence as its one shingle; without words it has none.
    """
    counts = words.counts
    padded_offsets = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[expand_ranges(padded_offsets[:-1], counts)] = words.hashes()
    folded = np.zeros(padded_offsets[-1], np.uint64)
    for place in range(width):
        folded *= GOLDEN_GAMMA
        folded += padded[place:][: len(folded)]
    per_text = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return mix(
        folded[expand_ranges(padded_offsets[:-1], per_text)]
    ), lengths_to_offsets(per_text)


def iter_text_batches(column: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """The rows of a text or binary column in portions of about ``limit`` bytes. No row is cut."""
    return batch_slices(
        pc.binary_length(column).fill_null(0).to_numpy() + _ROW_OVERHEAD, limit
    )


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, limit: int = BATCH_BYTES
) -> Callable[..., Column]:
    """A column function that runs ``compute`` on Arrow arrays, a portion of rows at a time.

    The first argument is the text, and its size decides the portions.
    """

    def by_portions(*columns: pa.Array) -> pa.Array:
        parts = iter_text_batches(columns[0], limit)
        return pa.concat_arrays(
            [compute(*(column[rows] for column in columns)) for rows in parts]
        )

    by_portions.__name__ = getattr(compute, "func", compute).__name__
    return F.arrow_udf(by_portions, result_type)
