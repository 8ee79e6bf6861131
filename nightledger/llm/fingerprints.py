"""Document fingerprints as invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A document is treated as a set of paragraphs (non-empty lines). Each paragraph's digest, which
matches Spark's ``xxhash64``, is added to one cell in each of three subtables. Subtracting the
tables of two versions cancels their shared paragraphs, and the remainder is decoded by peeling.
Fingerprint size therefore depends on the number of differences, not on document length.

All functions are row-wise column expressions, so extra columns, duplicate rows and empty DataFrames
need no special handling. Null text is treated as empty.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nightledger.llm.arrays import (
    binary_array,
    list_array,
    mix,
    lengths_to_offsets,
    parent_indices,
    struct_array,
)
from nightledger.llm.texts import Texts, make_text_udf

_CHANGES_SCHEMA = "likeness double, removed array<long>, added array<long>, cells int"
_NUM_SUBTABLES = 3
_CELL_BYTES = 16
_SPARK_HASH_SEED = 42


class _Digests(NamedTuple):
    row: np.ndarray
    digest: np.ndarray


def fingerprint(text: Column | str, cells: int = 24) -> Column:
    """Return a text's hex-encoded table, which can decode about one difference per two ``cells``."""
    _validate_cell_count(cells)

    def paragraph_table(column: pa.Array) -> pa.Array:
        tables = _build_tables(
            _hash_paragraphs(column), np.arange(len(column)), cells
        ).astype("<u8")
        return binary_array(tables.ravel(), np.arange(len(column) + 1) * tables[0].size)

    return F.hex(make_text_udf(paragraph_table, "binary")(text))


def diff_fingerprints(old: Column | str, new: Column | str, cells: int = 24) -> Column:
    """Compute the ``diff_paragraphs`` result from two stored fingerprints of ``cells`` cells.

    Returns null if either fingerprint is null or has the wrong size, or if there are too many
    differences to decode.
    """
    _validate_cell_count(cells)
    tables = [F.try_to_binary(side, F.lit("hex")) for side in (old, new)]
    empty_table = F.lit(bytes(cells * _CELL_BYTES))
    sizes_match = (F.length(tables[0]) == F.length(empty_table)) & (
        F.length(tables[1]) == F.length(empty_table)
    )
    changes = make_text_udf(_diff_fingerprint_batch, _CHANGES_SCHEMA)(
        *(F.when(sizes_match, table).otherwise(empty_table) for table in tables)
    )
    return F.when(sizes_match & (changes["cells"] > 0), changes)


def diff_paragraphs(old: Column | str, new: Column | str, cells: int = 24) -> Column:
    """Diff two texts by fingerprint, doubling the cell count until decoding succeeds.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs, the number
    of ``cells`` used, and ``likeness``, the Jaccard similarity of the two paragraph sets. The
    similarity is 1 if neither text has any paragraphs.
    """
    _validate_cell_count(cells)
    return make_text_udf(partial(_diff_text_batch, cells=cells), _CHANGES_SCHEMA)(
        old, new
    )


def _validate_cell_count(cells: int) -> None:
    if cells <= 0 or cells % _NUM_SUBTABLES:
        raise ValueError(
            f"cells must be a positive multiple of {_NUM_SUBTABLES}, not {cells}"
        )


def _hash_paragraphs(column: pa.Array) -> _Digests:
    texts = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
    sets = [set(text.split(b"\n")) - {b""} for text in texts]
    digests = [
        xxh64_intdigest(paragraph, _SPARK_HASH_SEED)
        for paragraphs in sets
        for paragraph in paragraphs
    ]
    return _Digests(
        parent_indices([len(paragraphs) for paragraphs in sets]),
        np.array(digests, np.uint64),
    )


def _pack_checksum_and_count(digests: np.ndarray) -> np.ndarray:
    """Pack a checksum (high 32 bits) and a count of one (low 32 bits) for a cell's second word."""
    return mix(digests) << 32 | 1


def _update_tables(tables: np.ndarray, entries: _Digests, operation: np.ufunc) -> None:
    cells = tables.shape[1]
    subtable_size = cells // _NUM_SUBTABLES
    checksums = _pack_checksum_and_count(entries.digest)
    flat = tables.ravel()
    for subtable in range(_NUM_SUBTABLES):
        cell = (mix(entries.digest + (subtable + 1)) % subtable_size).view(
            np.int64
        ) + subtable * subtable_size
        operation.at(flat, 2 * (entries.row * cells + cell), entries.digest)
        operation.at(flat, 2 * (entries.row * cells + cell) + 1, checksums)


def _build_tables(digests: _Digests, rows: np.ndarray, cells: int) -> np.ndarray:
    """Build a table for each of ``rows``, which must be ascending. Sums wrap around at 64 bits."""
    tables = np.zeros((len(rows), cells, 2), np.uint64)
    is_selected = np.isin(digests.row, rows)
    entries = _Digests(
        np.searchsorted(rows, digests.row[is_selected]), digests.digest[is_selected]
    )
    _update_tables(tables, entries, np.add)
    return tables


def _peel(
    tables: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, _Digests, _Digests]:
    """Decode difference tables in place, returning a success mask and the removed and added digests.

    A cell whose checksum matches its digest is pure: it holds only that digest, which is then
    removed from all of its cells. Processing one subtable at a time avoids decoding a digest twice.
    """
    subtable_size = tables.shape[1] // _NUM_SUBTABLES
    peeled, active = ([], []), np.arange(len(tables))
    for _ in range(tables.shape[1]):
        made_progress = np.zeros(len(tables), bool)
        for subtable in range(_NUM_SUBTABLES):
            for side, apply_sign, undo in zip(
                peeled, (np.positive, np.negative), (np.subtract, np.add)
            ):
                cells = apply_sign(
                    tables[
                        active,
                        subtable * subtable_size : (subtable + 1) * subtable_size,
                    ]
                )
                row, cell = np.nonzero(
                    cells[..., 1] == _pack_checksum_and_count(cells[..., 0])
                )
                side.append(_Digests(active[row], cells[row, cell, 0]))
                _update_tables(tables, side[-1], undo)
                made_progress[active[row]] = True
        if not len(active := np.flatnonzero(made_progress)):
            break
    is_decoded = ~tables.any(axis=(1, 2))
    removed, added = (
        _Digests(rows[row[is_decoded[row]]], digest[is_decoded[row]])
        for row, digest in map(_concat_digests, peeled)
    )
    return is_decoded, removed, added


def _diff_text_batch(old: pa.Array, new: pa.Array, cells: int) -> pa.Array:
    old_digests = _hash_paragraphs(old)
    new_digests = _hash_paragraphs(new)
    pending = np.arange(len(old))
    cells_used = np.zeros(len(old), np.int32)
    removed = []
    added = []
    while len(pending):
        difference = _build_tables(old_digests, pending, cells) - _build_tables(
            new_digests, pending, cells
        )
        is_decoded, removed_digests, added_digests = _peel(difference, pending)
        removed.append(removed_digests)
        added.append(added_digests)
        cells_used[pending] = cells
        pending, cells = pending[~is_decoded], 2 * cells
    old_counts = np.bincount(old_digests.row, minlength=len(old))
    return _build_changes_array(
        old_counts, _concat_digests(removed), _concat_digests(added), cells_used
    )


def _diff_fingerprint_batch(old: pa.Array, new: pa.Array) -> pa.Array:
    old_tables, new_tables = (
        Texts.of(x).data.copy().view("<u8").reshape(len(x), -1, 2) for x in (old, new)
    )
    is_decoded, removed, added = _peel(old_tables - new_tables, np.arange(len(old)))
    old_counts = (
        old_tables[..., 1].astype(np.uint32).sum(axis=1, dtype=np.int64)
        // _NUM_SUBTABLES
    )
    return _build_changes_array(
        old_counts, removed, added, is_decoded * np.int32(old_tables.shape[1])
    )


def _concat_digests(parts: list[_Digests]) -> _Digests:
    return _Digests(*map(np.concatenate, zip(*parts)))


def _build_changes_array(
    old_counts: np.ndarray, removed: _Digests, added: _Digests, cells: np.ndarray
) -> pa.Array:
    def group_by_row(entries: _Digests) -> tuple[np.ndarray, pa.Array]:
        counts = np.bincount(entries.row, minlength=len(old_counts))
        digests = entries.digest.view(np.int64)
        return counts, list_array(
            digests[np.lexsort((digests, entries.row))], lengths_to_offsets(counts)
        )

    (n_removed, removed_lists), (n_added, added_lists) = group_by_row(
        removed
    ), group_by_row(added)
    similarity = np.where(
        old_counts + n_added > 0,
        (old_counts - n_removed) / np.maximum(old_counts + n_added, 1),
        1.0,
    )
    return struct_array(
        likeness=similarity, removed=removed_lists, added=added_lists, cells=cells
    )
