"""Suffix-array deduplication using a depth-limited radix sort.

To find duplicates of at least ``min_length`` bytes, suffixes only need to be sorted by their first
``min_length`` bytes. Most-significant-digit passes refine groups of suffixes with equal prefixes,
and the groups that remain at that depth are exactly the duplicate windows.

The suffix array is partitioned by each window's *anchor*, a content-defined substring of half the
window's length. Equal windows therefore land in the same task, and adjacent windows usually share
an anchor and are shuffled as one text segment. A first pass over the anchors alone filters out
windows whose anchor appears in no other document. Identical segments are sorted only once, so the
sort scales with a task's distinct text rather than with how often that text is repeated. Hashes
only determine the partitioning: window equality is decided by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    GOLDEN_GAMMA,
    LEADING_BYTE_MASKS,
    binary_array,
    changes,
    sliding_uint64,
    expand_ranges,
    mix,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
)
from nightledger.llm.corpus import Corpus
from nightledger.llm.repeats import (
    WindowMatcher,
    build_hash_matcher,
    count_windows,
    find_matching_spans,
)
from nightledger.llm.texts import Texts, make_text_udf
from nightledger.llm.windows import (
    RANGE_COLUMNS,
    SPANS,
    Windows,
    flatten_spans,
    outside_spans,
    iter_windows,
)
from nightledger.operators.rows import unique_column_name

_ANCHORS_PER_BUCKET = 500_000
_SUFFIXES_PER_BUCKET = 1_000_000
_SUFFIXES_PER_BATCH = 20_000
# Only periodic text keeps one anchor for longer than this, and it splits into identical segments.
_WINDOWS_PER_SEGMENT = 256

# An anchor with more occurrences than this is a hot key, and its windows are spread over all tasks.
# Hot anchors are detected in a sample of documents. Only the most frequent are kept (at most 8 MB).
_CROWD = 2000
_SPOTTED_IN_ONE_OF = 100
_MAX_HOT_ANCHORS = 1_000_000


def remove_earlier_strings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring found in an earlier document.

    Earlier means a smaller ``doc_id``. Substrings are matched against the original input, may
    overlap, and never cross document boundaries. All input rows and columns are returned, along
    with the following columns, which replace any of the same name:

    - ``n_bytes``, ``n_removed``: the number of UTF-8 bytes in the input, and the number removed;
    - ``removed_spans``: the maximal removed byte ranges, as zero-based ``[start, end)`` offsets;
    - ``kept_bytes``: the exact remaining bytes;
    - ``text``: the remaining bytes as valid UTF-8, excluding partially removed characters.

    Null text is treated as empty and stays null. Duplicate rows count as one document and get the
    same result. A row whose id is null or maps to conflicting texts is excluded from matching:
    nothing is removed from it, and it causes no removals from other rows.
    """
    corpus = Corpus.of(docs)

    def build_columns(findings: Column) -> dict[str, Column]:
        spans = _spans_or_empty(findings)
        num_removed = F.aggregate(
            spans, F.lit(0), lambda total, s: total + (s["end"] - s["start"])
        )
        return {
            "text": _remove_text_spans(spans),
            "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
            "n_removed": num_removed.cast("long"),
            "removed_spans": spans,
            "kept_bytes": make_text_udf(_remove_byte_spans, "binary")("text", spans),
        }

    return corpus.with_findings(
        _find_duplicate_spans(corpus, min_length), build_columns
    )


def deduplicate_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Like ``remove_earlier_strings``, but only update ``text`` and drop fully duplicated rows."""
    corpus = Corpus.of(docs)
    drop_flag = unique_column_name(docs, "is_lost")

    def build_columns(findings: Column) -> dict[str, Column]:
        first_span = F.get(findings["spans"], 0)
        covers_all = first_span["end"] - first_span["start"] == F.octet_length("text")
        return {
            "text": _remove_text_spans(_spans_or_empty(findings)),
            drop_flag: F.coalesce(covers_all, F.lit(False)),
        }

    deduplicated = corpus.with_findings(
        _find_duplicate_spans(corpus, min_length), build_columns
    )
    return deduplicated.where(~F.col(drop_flag)).drop(drop_flag)


def find_duplicate_suffixes(
    data: np.ndarray, starts: np.ndarray, docs: np.ndarray, depth: int
) -> np.ndarray:
    """Return indices of suffixes whose first ``depth`` bytes match an earlier document's suffix.

    Each pass sorts only the groups whose next digit varies, and drops singleton groups. A digit
    has as many bytes as fit in a 64-bit sort key alongside the group index.
    """
    order = np.arange(len(starts))
    starts = starts.copy()
    is_group_start = order == 0
    digit_bytes = (64 - len(order).bit_length()) // 8
    words = sliding_uint64(data).byteswap()
    for offset in range(0, depth, digit_bytes):
        digits = words[offset:].take(starts) >> 64 - 8 * min(
            depth - offset, digit_bytes
        )
        if not len(splits := np.flatnonzero(changes(digits) > is_group_start)):
            continue
        boundaries = np.append(np.flatnonzero(is_group_start), len(order))
        split_groups = np.searchsorted(boundaries, splits) - 1
        split_groups = split_groups[changes(split_groups)]
        group_sizes = boundaries[split_groups + 1] - boundaries[split_groups]
        members = expand_ranges(boundaries[split_groups], group_sizes)
        keys = (
            parent_indices(group_sizes).view(np.uint64) << 8 * digit_bytes
            | digits[members]
        )
        key_order = np.argsort(keys, kind="stable")
        sorted_members = members[key_order]
        order[members], starts[members] = order[sorted_members], starts[sorted_members]
        is_group_start[members] = changes(keys[key_order])
        non_singletons = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        order = order[non_singletons]
        starts = starts[non_singletons]
        is_group_start = is_group_start[non_singletons]
    group_starts = np.flatnonzero(is_group_start)
    docs = docs[order]
    min_docs = np.repeat(
        np.minimum.reduceat(docs, group_starts), np.diff(group_starts, append=len(docs))
    )
    return order[docs > min_docs]


def _find_duplicate_spans(corpus: Corpus, width: int) -> DataFrame:
    texts = corpus.texts()
    estimated_anchors = 4 * corpus.total_bytes // (width + 3)
    anchor_matcher = build_hash_matcher(
        _tokenise_bytes, width, _build_anchor_records, places=["doc"]
    )
    candidates = find_matching_spans(
        texts, anchor_matcher, estimated_anchors // _ANCHORS_PER_BUCKET
    )

    build_records = partial(
        _build_text_records, crowded=_find_hot_anchors(texts, width)
    )
    find_duplicates = partial(_find_duplicate_windows, width=width)
    suffix_matcher = WindowMatcher(
        _tokenise_bytes, width, build_records, _find_duplicate_segments, find_duplicates
    )
    num_buckets = count_windows(candidates) // _SUFFIXES_PER_BUCKET
    return find_matching_spans(
        texts.join(candidates, "doc"), suffix_matcher, num_buckets, reach=width - 1
    )


def _tokenise_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return texts.data, texts.offsets


def _compute_anchor_hashes(windows: Windows) -> np.ndarray:
    """Return the anchor hash of the window at each byte offset.

    The anchor is the window's minimizer: the substring whose leading bytes have the lowest hash.
    """
    words = sliding_uint64(windows.tokens)
    anchor_length = max(windows.width // 2, 1)
    minimizers = (
        words[:-anchor_length] & LEADING_BYTE_MASKS[min(anchor_length, 8)]
    ) * GOLDEN_GAMMA
    minimizers.view(np.uint32)[::2] = np.arange(len(minimizers), dtype=np.uint32)
    covered = 1
    num_candidates = windows.width - anchor_length + 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    run_starts = np.flatnonzero(changes(minimizers))
    hashes = _hash_substrings(
        words, minimizers[run_starts].astype(np.uint32), anchor_length
    )
    return np.repeat(hashes, np.diff(run_starts, append=len(minimizers)))


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix(
            hashes
            + (words[offset:][starts] & LEADING_BYTE_MASKS[min(length - offset, 8)])
        )
    return hashes


def _build_anchor_records(windows: Windows) -> dict[str, np.ndarray]:
    anchor_hashes = _compute_anchor_hashes(windows)
    positions, ranges = windows.runs(anchor_hashes)
    routing_keys = anchor_hashes[positions]
    return {
        **ranges,
        "route": routing_keys,
        "name": (routing_keys >> 32).astype(np.uint32),
    }


def _find_hot_anchors(texts: DataFrame, width: int) -> pd.Index:
    """Find anchors too frequent for a single task. These affect only routing, never results."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for windows in iter_windows(batch, _tokenise_bytes, width):
                routing_keys = _build_anchor_records(windows)["route"]
                yield pa.record_batch({"anchor": routing_keys.view(np.int64)})

    sample = texts.where(f"pmod(xxhash64(doc), {_SPOTTED_IN_ONE_OF}) = 0")
    counts = sample.mapInArrow(extract_anchors, "anchor long").groupBy("anchor").count()
    hot_anchors = counts.where(f"count * {_SPOTTED_IN_ONE_OF} > {_CROWD}")
    top_anchors = hot_anchors.orderBy(F.desc("count")).limit(_MAX_HOT_ANCHORS).toArrow()
    return pd.Index(top_anchors["anchor"].to_numpy().view(np.uint64))


def _build_text_records(
    windows: Windows, crowded: pd.Index
) -> dict[str, np.ndarray | pa.Array]:
    """Build the text segments for each run of windows with the same routing key.

    Segments are padded to a multiple of eight bytes. A window with a hot anchor (one in
    ``crowded``) is routed by the hash of the whole window instead of its anchor.
    """
    words = sliding_uint64(windows.tokens)
    routing_keys = _compute_anchor_hashes(windows)
    positions, ranges = windows.runs(routing_keys)
    if (is_hot := crowded.get_indexer(routing_keys[positions]) >= 0).any():
        hot_positions = expand_ranges(positions[is_hot], ranges["length"][is_hot])
        routing_keys[hot_positions] = _hash_substrings(
            words, hot_positions, windows.width
        )
        positions, ranges = windows.runs(routing_keys)
    positions, ranges = _split_into_segments(positions, ranges)
    byte_lengths = ranges["length"] + windows.width - 1
    word_counts = (byte_lengths + 7) // 8
    offsets = lengths_to_offsets(word_counts)
    segments = words[expand_ranges(positions, word_counts, step=8)]
    segments[offsets[1:] - 1] &= LEADING_BYTE_MASKS[
        byte_lengths - 8 * (word_counts - 1)
    ]
    routing_keys = routing_keys[positions]
    segments = binary_array(segments, offsets)
    return {
        **ranges,
        "route": routing_keys,
        "part": (routing_keys >> 56).astype(np.uint8),
        "piece": segments,
    }


def _split_into_segments(
    positions: np.ndarray, ranges: dict[str, np.ndarray]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    counts = -(-ranges["length"] // _WINDOWS_PER_SEGMENT)
    run_idx = parent_indices(counts)
    offsets = expand_ranges(0, counts, step=_WINDOWS_PER_SEGMENT).astype(np.int32)
    return positions[run_idx] + offsets, {
        "doc": ranges["doc"][run_idx],
        "start": ranges["start"][run_idx] + offsets,
        "length": np.minimum(ranges["length"][run_idx] - offsets, _WINDOWS_PER_SEGMENT),
    }


def _factorize_segments(records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's segment code (by first appearance) and each segment's minimum doc id."""
    content_codes = (
        records["piece"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    codes, segments = pd.factorize(
        (content_codes.astype(np.int64) << 32) + records["length"].to_numpy()
    )
    min_docs = np.full(len(segments), np.iinfo(np.int64).max)
    np.minimum.at(min_docs, codes, records["doc"].to_numpy())
    return codes, min_docs


def _find_duplicate_segments(records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of duplicate segments and of those to forward (the earliest document's)."""
    codes, min_docs = _factorize_segments(records)
    is_duplicate = records["doc"].to_numpy() > min_docs[codes]
    return is_duplicate, ~is_duplicate


def _find_duplicate_windows(records: pa.Table, width: int) -> pa.Table:
    """Return the ranges of windows that also occur in an earlier document.

    Each distinct segment is sorted once, for its earliest document. Copies in later documents are
    marked as duplicates in full.
    """
    records = records.sort_by("part")
    codes, min_docs = _factorize_segments(records)
    representatives = np.empty(len(min_docs), np.int64)
    representatives[codes] = np.arange(len(codes))
    segment_idx, offsets, lengths = _find_duplicate_runs(
        records.take(representatives), min_docs, width
    )

    docs = records["doc"].to_numpy()
    starts = records["start"].to_numpy()
    is_duplicate = docs > min_docs[codes]
    run_counts = np.bincount(segment_idx, minlength=len(min_docs))
    counts = np.where(is_duplicate, 0, run_counts[codes])
    record_idx = parent_indices(counts)
    run_idx = expand_ranges(lengths_to_offsets(run_counts)[codes], counts)
    partial_matches = pa.table(
        [docs[record_idx], starts[record_idx] + offsets[run_idx], lengths[run_idx]],
        RANGE_COLUMNS,
    )
    return pa.concat_tables(
        [partial_matches, records.select(RANGE_COLUMNS).filter(is_duplicate)]
    )


def _find_duplicate_runs(
    records: pa.Table, docs: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return the record index, start and length of each window run found in an earlier document.

    Records must be ordered by ``part``. Suffixes are sorted a few parts at a time, so that the
    radix passes fit in the CPU cache.
    """
    segments = Texts.of(records["piece"].combine_chunks())
    lengths = records["length"].to_numpy()
    boundaries = np.append(
        np.flatnonzero(changes(records["part"].to_numpy())), len(records)
    )
    window_offsets = lengths_to_offsets(lengths)
    is_duplicate = np.zeros(window_offsets[-1], bool)
    for parts in batch_slices(np.diff(window_offsets[boundaries]), _SUFFIXES_PER_BATCH):
        start = boundaries[parts.start]
        end = boundaries[parts.stop]
        offsets = segments.offsets[start : end + 1]
        counts = lengths[start:end]
        suffix_starts = expand_ranges(offsets[:-1] - offsets[0], counts)
        suffix_docs = docs[start:end].repeat(counts)
        duplicates = find_duplicate_suffixes(
            segments.data[offsets[0] : offsets[-1]], suffix_starts, suffix_docs, width
        )
        is_duplicate[window_offsets[start] + duplicates] = True
    mask_windows = Windows(
        is_duplicate, 1, np.arange(len(records)), np.zeros_like(lengths), lengths
    )
    positions, ranges = mask_windows.runs(is_duplicate)
    return [ranges[name][is_duplicate[positions]] for name in RANGE_COLUMNS]


def _spans_or_empty(findings: Column) -> Column:
    return F.coalesce(findings["spans"], F.array().cast(SPANS))


def _remove_text_spans(spans: Column) -> Column:
    remaining_bytes = make_text_udf(_remove_character_spans, "binary")("text", spans)
    return F.when(F.isnotnull("text"), remaining_bytes.cast("string"))


def _remove_byte_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    return _filter_bytes(texts, outside_spans(spans, texts.offsets))


def _remove_character_spans(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    keep_mask = outside_spans(spans, texts.offsets)
    is_continuation = np.append(texts.data >> 6 == 0b10, False)
    is_continuation[texts.offsets] = False
    row, starts, ends = flatten_spans(spans)
    starts = texts.offsets[row] + starts
    ends = texts.offsets[row] + ends
    for _ in range(3):
        starts = starts[is_continuation[starts]] - 1
        ends = ends[is_continuation[ends]] + 1
        keep_mask[starts] = keep_mask[ends - 1] = False
    return _filter_bytes(texts, keep_mask)


def _filter_bytes(texts: Texts, kept: np.ndarray) -> pa.Array:
    removed_before = np.searchsorted(np.flatnonzero(~kept), texts.offsets)
    return binary_array(texts.data[kept], texts.offsets - removed_before)
