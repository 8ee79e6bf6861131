"""Viterbi decoding over a text's lattice of subword pieces, in the max-plus semiring.

A long text can be split into chunks at any character. The *state* at a chunk boundary is the piece
covering the preceding character, plus how far that piece extends past the boundary. A chunk's
transfer matrix holds the best score from each entry state to each exit state. Max-plus matrix
multiplication is associative, so a tree reduction finds the boundary states on the best path
through the whole text. Each chunk is then backtracked independently.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    binary_array,
    expand_ranges,
    list_array,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
)
from nightledger.llm.pieces import Vocabulary
from nightledger.llm.texts import Texts
from nightledger.llm.trie import NONE, code_points

# Sparse matrix indexed by entry state, then exit state. Pairs with no path are omitted.
TransferMatrix = dict[int, dict[int, float]]

_CHARS_PER_BATCH = 1 << 18


class Chunk(NamedTuple):
    """The span ``text[start:stop]``, with enough surrounding text for pieces that cross its ends."""

    text: str
    start: int
    stop: int


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Return the piece ids on the best path through each normalised text.

    No piece crosses into the spaces before a word, so each distinct word is encoded only once.
    """
    batch = Texts.of(texts)
    is_space = batch.data == ord(" ")
    is_word_start = np.zeros(len(batch.data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] > is_space[:-1]
    is_word_start[batch.offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = binary_array(batch.data, word_offsets).dictionary_encode()
    distinct = words.dictionary.cast(pa.string())
    slices = batch_slices(np.diff(Texts.of(distinct).offsets), _CHARS_PER_BATCH)
    encoded = [
        _encode_words(vocabulary, distinct[batch_slice]) for batch_slice in slices
    ]
    ids = (
        pa.chunked_array(encoded, pa.list_(pa.int32()))
        .combine_chunks()
        .take(words.indices)
    )
    return list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(word_offsets, batch.offsets)]
    )


def split_into_chunks(vocabulary: Vocabulary, text: str, size: int) -> Iterator[Chunk]:
    """Split a normalised text every ``size`` characters. The last chunk includes the remainder."""
    size = max(size, vocabulary.longest)
    margin = vocabulary.longest
    boundaries = [*range(0, max(len(text) - size + 1, 1), size), len(text)]
    for start, stop in zip(boundaries, boundaries[1:]):
        context_start = max(start - margin, 0)
        yield Chunk(
            text[context_start : stop + margin],
            start - context_start,
            stop - context_start,
        )


def build_transfer_matrix(vocabulary: Vocabulary, chunk: Chunk) -> TransferMatrix:
    """Build a chunk's transfer matrix, up to an additive constant.

    The first chunk has a single entry state, and the last has a single exit state.
    """
    max_piece_length, (_, start, stop) = vocabulary.longest, chunk
    sentinel_state = vocabulary.unknown * max_piece_length
    if not start and stop == len(chunk.text):
        return {sentinel_state: {sentinel_state: 0.0}}
    lattice = _build_lattice(vocabulary, *code_points(pa.array([chunk.text])))
    positions, depths = np.nonzero(lattice[:start] != NONE)
    overlaps = positions + depths + 1 - start
    entries = (
        (lattice[positions, depths] * max_piece_length + overlaps)[overlaps >= 0]
        if start
        else [sentinel_state]
    )

    # Every path passes through every split point, so the span between two split points adds the
    # same score to all paths. Replace it with one unknown character, which can adjoin any piece.
    splits = _find_split_points(lattice)
    if len(splits := splits[(splits >= start + max_piece_length) & (splits < stop)]):
        placeholder = np.array(
            [vocabulary.unknown] + [NONE] * (max_piece_length - 1), np.int32
        )
        lattice = np.vstack([lattice[: splits[0]], placeholder, lattice[splits[-1] :]])
        stop -= splits[-1] - splits[0] - 1

    matrix = {}
    for batch_slice in batch_slices(
        np.full(len(entries), len(lattice)), 4 * _CHARS_PER_BATCH
    ):
        prev_pieces, overlap = np.divmod(entries[batch_slice], max_piece_length)
        bases = np.arange(len(prev_pieces)) * len(lattice)
        tiled = np.tile(lattice, (len(bases), 1))
        scores, last_pieces = _viterbi_forward(
            vocabulary, tiled, bases + start + overlap, bases + stop, prev_pieces
        )
        for entry_state, base in zip(entries[batch_slice], bases):
            exit_scores, pieces = (
                x[base + stop - 1 : base + len(lattice)] for x in (scores, last_pieces)
            )
            reachable = np.flatnonzero(np.isfinite(exit_scores))
            exits = (
                pieces[reachable] * max_piece_length + reachable
                if stop < len(lattice)
                else [sentinel_state]
            )
            matrix[int(entry_state)] = dict(
                zip(map(int, exits), exit_scores[reachable].tolist())
            )
    return matrix


def find_best_boundary_offsets(
    matrices: Sequence[TransferMatrix], max_piece_length: int
) -> list[int]:
    """Return how far the best path's pieces extend past each chunk's start and the last one's end.

    Adjacent matrices are multiplied in a tree reduction. A top-down pass then uses each product's
    entry and exit states to select the best state between its two halves.
    """
    levels = [list(matrices)]
    while len(children := levels[-1]) > 1:
        unpaired = children[-1:] if len(children) % 2 else []
        levels.append(
            [*map(_max_plus_product, children[::2], children[1::2]), *unpaired]
        )
    states = [next(iter(matrices[0]))] * 2
    for level in reversed(levels[:-1]):
        child_states = []
        for i, (entry_state, exit_state) in enumerate(zip(states, states[1:])):
            child_states.append(entry_state)
            if 2 * i + 1 < len(level):
                left, right = level[2 * i][entry_state], level[2 * i + 1]
                child_states.append(
                    max(
                        sorted(left),
                        key=lambda s: left[s] + right[s].get(exit_state, -np.inf),
                    )
                )
        states = [*child_states, states[-1]]
    return [state % max_piece_length for state in states]


def _max_plus_product(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    product = {entry_state: {} for entry_state in left}
    for entry_state, row in product.items():
        for middle_state, left_score in left[entry_state].items():
            for exit_state, right_score in right[middle_state].items():
                row[exit_state] = max(
                    row.get(exit_state, -np.inf), left_score + right_score
                )
    return product


def _build_lattice(
    vocabulary: Vocabulary, chars: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return piece ids by start position and length. Unmatched single characters map to unknown."""
    lattice = np.full((len(chars), vocabulary.longest), NONE, np.int32)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    positions = np.arange(len(chars))
    nodes = np.zeros(len(chars), np.int64)
    for depth in range(vocabulary.longest):
        matched, nodes = vocabulary.trie.step(nodes, chars[positions + depth])
        positions = positions[matched]
        lattice[positions, depth] = vocabulary.trie.values[nodes]
        has_next = positions + depth + 1 < ends[positions]
        positions = positions[has_next]
        nodes = nodes[has_next]
    lattice[lattice[:, 0] == NONE, 0] = vocabulary.unknown
    return lattice


def _find_split_points(lattice: np.ndarray) -> np.ndarray:
    """Return the positions that no piece spans, including the start and end of the lattice."""
    next_positions = np.arange(1, len(lattice) + 1)
    max_depths = lattice.shape[1] - 1 - (lattice != NONE)[:, ::-1].argmax(axis=1)
    return np.append(
        0,
        next_positions[
            np.maximum.accumulate(next_positions + max_depths) == next_positions
        ],
    )


def _viterbi_forward(
    vocabulary: Vocabulary,
    lattice: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    prev_pieces: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and last piece of the best path ending at each character.

    The pass is vectorized across lattice segments, each starting from its entry in ``prev_pieces``.
    """
    best_scores = np.full(len(lattice), -np.inf)
    last_pieces = np.full(len(lattice), vocabulary.unknown, np.int32)
    positions, scores = starts, np.zeros(len(starts))
    while len(positions):
        candidates = lattice[positions].ravel()
        valid = np.flatnonzero(candidates != NONE)
        segment = valid // lattice.shape[1]
        pieces = candidates[valid]
        totals = scores[segment] + vocabulary.weights(prev_pieces[segment], pieces)
        ends = positions[segment] + valid - segment * lattice.shape[1]
        improved = np.flatnonzero(totals > best_scores[ends])
        best_scores[ends[improved]], last_pieces[ends[improved]] = (
            totals[improved],
            pieces[improved],
        )
        has_next = positions + 1 < stops
        positions = positions[has_next]
        stops = stops[has_next]
        positions, scores, prev_pieces = (
            positions + 1,
            best_scores[positions],
            last_pieces[positions],
        )
    return best_scores, last_pieces


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    chars, offsets = code_points(words)
    lattice = _build_lattice(vocabulary, chars, offsets)
    splits = _find_split_points(lattice)
    starts, pos = splits[:-1], splits[1:] - 1
    _, last_pieces = _viterbi_forward(
        vocabulary, lattice, starts, pos + 1, np.full(len(pos), vocabulary.unknown)
    )
    counts = np.zeros(len(chars), np.int64)
    while len(pos):
        counts[pos] = 1
        pos = pos - vocabulary.lengths[last_pieces[pos]]
        pos, starts = pos[pos >= starts], starts[pos >= starts]

    # Unknown characters fall back to their UTF-8 bytes. If the model has no byte fallback,
    # consecutive unknown characters collapse into a single unknown piece.
    is_unknown = (last_pieces == vocabulary.unknown) & (counts > 0)
    if not len(vocabulary.byte_pieces):
        same_word = np.diff(parent_indices(np.diff(offsets))) == 0
        counts[1:][is_unknown[1:] & is_unknown[:-1] & same_word] = 0
        return list_array(
            np.repeat(last_pieces, counts), lengths_to_offsets(counts)[offsets]
        )
    utf8_sequences = [chr(char).encode() for char in chars[is_unknown].tolist()]
    counts[is_unknown] = list(map(len, utf8_sequences))
    ids = np.repeat(last_pieces, counts)
    id_offsets = lengths_to_offsets(counts)
    fallback_bytes = np.frombuffer(b"".join(utf8_sequences), np.uint8)
    ids[expand_ranges(id_offsets[:-1][is_unknown], counts[is_unknown])] = (
        vocabulary.byte_pieces[fallback_bytes]
    )
    return list_array(ids, id_offsets[offsets])
