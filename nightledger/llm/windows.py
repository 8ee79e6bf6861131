"""Fixed-width sliding windows over document tokens, and ranges of those windows.

A window is identified by its document and the index of its first token. A *range* is a row of
``doc``, ``start`` and ``length`` that represents ``length`` consecutive windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from nightledger.llm.arrays import (
    changes,
    expand_ranges,
    list_array,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    struct_array,
)
from nightledger.llm.texts import Texts, iter_text_batches

# Returns the concatenated tokens of a text batch and each text's token offsets.
Tokeniser = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

RANGE_COLUMNS = ["doc", "start", "length"]
SPANS = "array<struct<start: int, end: int>>"

_TOKENS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Windows:
    """A batch of window ranges and the concatenated tokens they cover."""

    tokens: np.ndarray
    width: int
    docs: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def runs(self, labels: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Split the ranges into runs of consecutive windows with the same label.

        ``labels`` is indexed by each window's first token. Returns each run's offset in ``tokens``
        and the range columns of the runs.
        """
        range_offsets = lengths_to_offsets(self.lengths + self.width - 1)[:-1]
        is_boundary = np.zeros(len(self.tokens) + 1, bool)
        is_boundary[: len(labels)] = changes(labels)
        is_boundary[range_offsets] = is_boundary[range_offsets + self.lengths] = True
        boundaries = np.flatnonzero(is_boundary)
        range_idx = np.searchsorted(range_offsets, boundaries, "right") - 1
        relative_offsets = boundaries - range_offsets[range_idx]
        valid_idx = np.flatnonzero(relative_offsets < self.lengths[range_idx])
        range_idx = range_idx[valid_idx]
        return boundaries[valid_idx], {
            "doc": self.docs[range_idx],
            "start": (self.starts[range_idx] + relative_offsets[valid_idx]).astype(
                np.int32
            ),
            "length": (boundaries[valid_idx + 1] - boundaries[valid_idx]).astype(
                np.int32
            ),
        }


def iter_windows(
    batch: pa.RecordBatch, tokenise: Tokeniser, width: int
) -> Iterator[Windows]:
    """Yield the windows of each ``text``, restricted to ``spans`` if the batch has that column.

    Output batches are bounded in size regardless of text length.
    """
    for rows in iter_text_batches(batch["text"]):
        sub_batch = batch[rows]
        tokens, offsets = tokenise(Texts.of(sub_batch["text"]))
        if "spans" in sub_batch.schema.names:
            row, starts, ends = flatten_spans(sub_batch["spans"])
        else:
            row = np.arange(len(sub_batch))
            ends = np.maximum(np.diff(offsets) - width + 1, 0)
            starts = np.zeros_like(ends)
        n_chunks = -((starts - ends) // _TOKENS_PER_BATCH)
        row = np.repeat(row, n_chunks)
        starts = expand_ranges(starts, n_chunks, step=_TOKENS_PER_BATCH)
        lengths = np.minimum(np.repeat(ends, n_chunks) - starts, _TOKENS_PER_BATCH)
        docs = sub_batch["doc"].to_numpy()[row]
        range_offsets, sizes = offsets[row] + starts, lengths + width - 1
        for slc in batch_slices(sizes, _TOKENS_PER_BATCH):
            chunks = [
                tokens[pos : pos + size]
                for pos, size in zip(range_offsets[slc], sizes[slc])
            ]
            yield Windows(
                np.concatenate(chunks), width, docs[slc], starts[slc], lengths[slc]
            )


def merge_ranges(ranges: pa.Table, reach: int = 0) -> pa.Table:
    """Extend each range by ``reach``, then merge overlapping or adjacent ranges.

    The result is sorted by start within each document.
    """
    codes, docs = pd.factorize(ranges["doc"].to_numpy())
    starts = (codes << 32) + ranges["start"].to_numpy()
    starts, ends = np.sort(starts), np.sort(
        starts + ranges["length"].to_numpy() + reach
    )
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_range_start]
    ends = ends[np.roll(is_range_start, -1)]
    columns = [
        docs[starts >> 32],
        starts.astype(np.int32),
        (ends - starts).astype(np.int32),
    ]
    return pa.table(columns, RANGE_COLUMNS)


def spans_by_document(merged: pa.Table) -> pa.Table:
    """Group merged ranges into one row per ``doc`` with a list of ``spans``."""
    docs, starts, lengths = (merged[name].to_numpy() for name in RANGE_COLUMNS)
    offsets = np.flatnonzero(changes(docs))
    spans = struct_array(start=starts, end=starts + lengths)
    return pa.table(
        {
            "doc": docs[offsets],
            "spans": list_array(spans, np.append(offsets, len(docs))),
        }
    )


def flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span in a list column."""
    starts, ends = (
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )
    return parent_indices(list_lengths(spans)), starts, ends


def outside_spans(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of tokens outside their row's spans. Spans must be sorted and disjoint."""
    row, starts, ends = flatten_spans(spans)
    boundaries = np.column_stack([offsets[row] + starts, offsets[row] + ends]).ravel()
    run_lengths = np.diff(boundaries, prepend=0, append=offsets[-1])
    return np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
