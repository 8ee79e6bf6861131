"""Substring deduplication by recompression (Jeż, 2015).

Each round has two steps: block compression replaces each run of a repeated symbol with a new
symbol, then pair compression merges each *left* symbol with a *right* symbol that follows it. A
symbol is identified by a hash of what it replaces, and one bit of that hash assigns it to the left
or right set in each round. All tasks therefore produce the same symbols without a shared
dictionary, and equal substrings compress to equal symbols except near their boundaries. A window's
*interior* symbols are those that no word outside the window can affect.

Deduplication takes two Spark passes:

1. Candidate generation: each window selects one high-level interior symbol as its anchor. A window
   can only be a duplicate if the same anchor was also selected at another position.
2. Verification: each candidate window is recompressed to a single hash, and windows with equal
   hashes are duplicates. Hashes have 64 bits in addition to those used for bucketing, so the
   probability that a collision removes a given window is less than 1 in 10^13.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    changes,
    mix,
    lengths_to_offsets,
    struct_array,
)
from nightledger.llm.corpus import Corpus
from nightledger.llm.repeats import (
    build_hash_matcher,
    count_windows,
    find_matching_spans,
)
from nightledger.llm.texts import Texts, make_text_udf
from nightledger.llm.windows import SPANS, Windows, outside_spans

_RECORDS_PER_BUCKET = 500_000
# Symbols spanning at least this many words are rare enough to use as anchors. Among them, the one
# that is interior to the most windows is selected.
_MIN_ANCHOR_WORDS = 3
_POSITION_COLUMNS = ["doc", "start"]


def remove_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that occurs more than once.

    All occurrences are removed, including those within a single document. Duplicates are detected
    on the original input. Words are split on ASCII whitespace and compared without normalisation.
    All input rows and columns are returned, with the following columns added or overwritten:

    - ``n_words``, ``n_removed``: the number of input words and of removed words;
    - ``removed_spans``: the maximal spans of removed words, from ``start`` to ``end`` (exclusive);
    - ``text``: the remaining words, joined by single spaces.

    A null text has no words and stays null. Duplicate rows count as one document and get the same
    result. Rows whose id is null or maps to multiple distinct texts are excluded from matching and
    have no words removed.
    """
    corpus = Corpus.of(docs)

    def build_output_columns(findings: Column) -> dict[str, Column]:
        spans = F.coalesce(findings["spans"], F.array().cast(SPANS))
        cleaned = make_text_udf(
            _remove_word_spans, "kept binary, words long, removed long"
        )("text", spans)
        return {
            "text": F.when(F.isnotnull("text"), cleaned["kept"].cast("string")),
            "n_words": cleaned["words"],
            "n_removed": cleaned["removed"],
            "removed_spans": spans,
        }

    return corpus.with_findings(
        _find_duplicate_spans(corpus, min_words), build_output_columns
    )


def _find_duplicate_spans(corpus: Corpus, width: int) -> DataFrame:
    texts = corpus.texts()
    anchor_matcher = build_hash_matcher(
        _tokenise_words, width, _select_anchor_symbols, _POSITION_COLUMNS
    )
    candidates = find_matching_spans(
        texts, anchor_matcher, corpus.total_bytes // width // _RECORDS_PER_BUCKET
    )
    window_matcher = build_hash_matcher(
        _tokenise_words, width, _hash_windows, _POSITION_COLUMNS
    )
    num_buckets = count_windows(candidates) // _RECORDS_PER_BUCKET
    return find_matching_spans(
        texts.join(candidates, "doc"), window_matcher, num_buckets, reach=width - 1
    )


@dataclass(frozen=True)
class _RewriteStep:
    """A single compression step that rewrites ``symbols`` into ``parents``.

    Parent ``i`` replaces ``symbols[edges[i]:edges[i + 1]]``. The two masks mark the symbols that
    are eligible to merge with a preceding or a following symbol, respectively.
    """

    symbols: np.ndarray
    parents: np.ndarray
    edges: np.ndarray
    joins_backward: np.ndarray
    joins_forward: np.ndarray


def _iter_rewrite_steps(symbols: np.ndarray) -> Iterator[_RewriteStep]:
    """Yield alternating block and pair compression steps indefinitely."""
    for round_idx in count():
        can_merge = np.ones(len(symbols), bool)
        step = _rewrite(symbols, changes(symbols), can_merge, can_merge)
        yield step
        is_left = step.parents & np.uint64(1 << round_idx % 64) != 0
        is_group_start = is_left.copy()
        is_group_start[0] = True
        is_group_start[1:] |= ~is_left[:-1]
        step = _rewrite(step.parents, is_group_start, ~is_left, is_left)
        yield step
        symbols = step.parents


def _rewrite(
    symbols: np.ndarray,
    is_group_start: np.ndarray,
    joins_backward: np.ndarray,
    joins_forward: np.ndarray,
) -> _RewriteStep:
    edges = np.flatnonzero(np.append(is_group_start, True))
    parents = symbols[edges[:-1]]
    sizes = np.diff(edges)
    merged = np.flatnonzero(sizes > 1)
    first = parents[merged]
    second = symbols[edges[merged] + 1]
    parents[merged] = mix(mix(first + sizes[merged].view(np.uint64)) + second)
    return _RewriteStep(symbols, parents, edges, joins_backward, joins_forward)


def _tokenise_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    return words.hashes(), words.offsets


def _find_interior_symbols(words: np.ndarray, width: int) -> list[np.ndarray]:
    """Return the hash, word count, and first and last window index of each interior symbol."""
    offsets = np.arange(len(words) + 1, dtype=np.int32)
    first = np.maximum(offsets[:-1] - width + 1, 0)
    last = np.minimum(offsets[:-1], len(words) - width)
    levels = [(words, np.ones(len(words), np.int32), first, last)]
    for step in _iter_rewrite_steps(words):
        first_child = step.edges[:-1]
        last_child = step.edges[1:] - 1
        last = np.append(last, np.int32(-1))[
            first_child - step.joins_backward[first_child]
        ]
        first = np.append(first, np.int32(len(words)))[
            last_child + step.joins_forward[last_child]
        ]
        offsets = offsets[step.edges]
        is_interior = first <= last
        if not is_interior.any():
            return [np.concatenate(column) for column in zip(*levels)]
        merged = np.flatnonzero(is_interior & (last_child > first_child))
        levels.append(
            (
                step.parents[merged],
                offsets[merged + 1] - offsets[merged],
                first[merged],
                last[merged],
            )
        )


def _select_anchor_symbols(windows: Windows) -> dict[str, np.ndarray]:
    """Return one record for each run of consecutive windows that select the same anchor symbol.

    A window's anchor depends only on its own words. The text is padded so that the number of
    windows a symbol is interior to does not depend on the text boundaries. Each anchor is hashed
    together with the context words that make it interior.
    """
    width = windows.width
    words = np.pad(windows.tokens, width)
    hashes, sizes, first, last = _find_interior_symbols(words, width)
    window_counts = last - first + 1
    scores = np.minimum(sizes, _MIN_ANCHOR_WORDS) << 8 | np.minimum(window_counts, 255)
    ranks = (
        scores.astype(np.uint64) << 52
        | hashes >> 44 << 32
        | np.arange(len(hashes), dtype="u8")
    )
    window_anchors = _max_over_covering_intervals(
        ranks, first, window_counts, len(words)
    ).astype(np.uint32)[width:-width]
    positions, ranges = windows.runs(window_anchors)
    anchors = window_anchors[positions]
    prefix_sums = np.append(np.uint64(0), np.cumsum(words))
    routing_hashes = mix(
        hashes[anchors]
        + prefix_sums[first[anchors] + width]
        - prefix_sums[last[anchors]]
    )
    return {
        **ranges,
        "route": routing_hashes,
        "name": (routing_hashes >> 32).astype(np.uint32),
    }


def _max_over_covering_intervals(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the intervals that cover it.

    Uses a reverse sparse table: each interval is covered by two blocks of power-of-two length, and
    each block's maximum is propagated to its two halves, level by level.
    """
    levels = np.frexp(lengths)[1] - 1
    maxima = np.zeros(size, np.uint64)
    for level in range(levels.max(), -1, -1):
        block_size = 1 << level
        indices = np.flatnonzero(levels == level)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(
            maxima, starts[indices] + lengths[indices] - block_size, values[indices]
        )
    return maxima


def _hash_windows(windows: Windows) -> dict[str, np.ndarray]:
    """Return one record per window, keyed by a hash of its contents.

    The hash accumulates the symbols trimmed from both ends of the window's interior at each step.
    Together these symbols cover the whole window, and they depend on nothing outside it.
    """
    low, ranges = windows.runs(np.arange(len(windows.tokens)))
    high, window_ids = low + windows.width, np.arange(len(low))
    prefix, suffix = np.zeros((2, len(low)), np.uint64)
    prefix_hashes, suffix_hashes = np.zeros((2, len(low)), np.uint64)
    for step in _iter_rewrite_steps(windows.tokens):
        parent_idx = np.repeat(
            np.arange(len(step.edges)), np.append(np.diff(step.edges), 1)
        )
        new_low = parent_idx[low] + step.joins_backward[low]
        inner_low = np.minimum(step.edges[new_low], high)
        prefix = _update_hash(prefix, step.symbols[low], inner_low - low)
        new_high = parent_idx[high - 1] + 1 - step.joins_forward[high - 1]
        inner_high = np.maximum(step.edges[new_high], inner_low)
        suffix = _update_hash(suffix, step.symbols[high - 1], high - inner_high)
        low, high = new_low, new_high
        if (is_done := low >= high).any():
            prefix_hashes[window_ids[is_done]], suffix_hashes[window_ids[is_done]] = (
                prefix[is_done],
                suffix[is_done],
            )
            active = np.flatnonzero(~is_done)
            low, high, window_ids, prefix, suffix = (
                x[active] for x in (low, high, window_ids, prefix, suffix)
            )
        if not len(low):
            return {
                **ranges,
                "route": mix(prefix_hashes + mix(suffix_hashes)),
                "name": mix(prefix_hashes) + suffix_hashes,
            }


def _update_hash(
    name: np.ndarray, symbols: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    return (name ^ name >> 32) * GOLDEN_GAMMA + (symbols | 1) * run_lengths.view(
        np.uint64
    )


def _remove_word_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    words = texts.words()
    retained_idx = np.flatnonzero(outside_spans(spans, words.offsets))
    doc_offsets = np.searchsorted(retained_idx, words.offsets)
    retained_counts = np.diff(doc_offsets)
    # Copy the whitespace byte after each word as a plain space, except after a document's last word.
    has_separator = np.ones(len(retained_idx), bool)
    has_separator[doc_offsets[1:][retained_counts > 0] - 1] = False
    starts = words.starts[retained_idx]
    sizes = words.lengths[retained_idx] + has_separator
    boundaries = np.column_stack([starts, starts + sizes]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(texts.data))
    data = texts.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)
    ]
    byte_offsets = lengths_to_offsets(sizes)
    data[byte_offsets[1:][has_separator] - 1] = ord(" ")
    cleaned_texts = binary_array(data, byte_offsets[doc_offsets])
    return struct_array(
        kept=cleaned_texts, words=words.counts, removed=words.counts - retained_counts
    )
