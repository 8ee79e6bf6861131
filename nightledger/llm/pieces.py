"""SentencePiece vocabulary and weights for encoding text as the best path through a lattice.

In a unigram model, a piece's weight is its score. A BPE model has no additive score, but its
encoding is the only segmentation in which every adjacent pair is unchanged when encoded on its own
(Berglund and van der Merwe, 2023). A BPE piece therefore has weight 0 after a compatible piece and
negative infinity otherwise. One max-plus recurrence then matches SentencePiece for both types.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from nightledger.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    list_lengths,
    lengths_to_offsets,
)
from nightledger.llm.texts import Texts
from nightledger.llm.trie import Trie

# SentencePiece's marker for a space. This module uses plain spaces in pieces and texts.
_SPACE_MARKER = "▁"
# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MEMO_BITS = 20


@dataclass(frozen=True)
class UnigramWeights:
    """Unigram weights: each piece's score, independent of the previous piece."""

    scores: np.ndarray

    def __call__(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self.scores[pieces]


@dataclass(frozen=True)
class PairWeights:
    """BPE weights: a piece may follow another only if no merge would cross their boundary.

    Row ``i`` of the arrays records the merges that build piece ``i``: each merge's score, and the
    first and last symbol before it is applied. ``joins`` indexes the symbol pairs that can merge.
    """

    scores: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    joins: pd.Index
    join_scores: np.ndarray

    def __call__(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        pairs = previous.astype(np.int64) * len(self.scores) + pieces
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - _MEMO_BITS).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            codes, new_pairs = pd.factorize(pairs[misses])
            is_compatible = self._stay_apart(*np.divmod(new_pairs, len(self.scores)))
            entries[misses] = self._memo[slots[misses]] = (
                new_pairs << 1 | is_compatible
            )[codes]
        return np.where(entries & 1, 0.0, -np.inf)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache. Each entry packs a pair key with its result in the lowest bit."""
        return np.full(1 << _MEMO_BITS, -1)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check pair compatibility by replaying merges, highest score first, leftmost on ties."""
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = left * self.scores.shape[1]
        right = right * self.scores.shape[1]
        while len(pair_idx):
            left_score = self.scores.take(left)
            right_score = self.scores.take(right)
            boundary_key = self.lasts.take(left) * np.int64(
                len(self.scores)
            ) + self.firsts.take(right)
            boundary_score = self.join_scores[self.joins.get_indexer(boundary_key)]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[pair_idx[crosses_boundary]] = False
            active = ~crosses_boundary & np.isfinite(
                np.maximum(left_score, right_score)
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
        return is_compatible


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces by id, with a trie of matchable pieces and each piece's decoded bytes."""

    trie: Trie
    weights: UnigramWeights | PairWeights
    lengths: np.ndarray
    surfaces: pa.Array
    unknown: int
    byte_pieces: np.ndarray
    leading_space: bool
    normaliser: bytes | None

    @cached_property
    def longest(self) -> int:
        return int(self.lengths.max())

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation to valid UTF-8 texts. Nulls become empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        if self.normaliser:
            texts = pa.array(
                map(self._processor.normalize, texts.to_pylist()), pa.string()
            )
        elif self.leading_space:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.replace_substring(texts, _SPACE_MARKER, " ")

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes. Null or out-of-range ids decode as unknown."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown
        )
        decoded = Texts.of(self.surfaces.take(flat_ids))
        return binary_array(
            decoded.data, decoded.offsets[lengths_to_offsets(list_lengths(ids))]
        )

    def restore(self, normalised: pa.Array) -> pa.Array:
        """Return texts as bytes, stripping the leading space added by normalisation."""
        texts = normalised.cast(pa.binary())
        if not self.leading_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.normaliser)


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a unigram or BPE model on the driver. Executors do not need access to the file."""
    model_bytes = Path(model_path).read_bytes()
    model = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    trainer = model.trainer_spec
    normaliser_spec = model.normalizer_spec
    texts = [entry.piece.replace(_SPACE_MARKER, " ") for entry in model.pieces]
    scores = np.array([entry.score for entry in model.pieces])

    def get_piece_ids(piece_type: int) -> dict[str, int]:
        return {
            texts[n]: n
            for n, entry in enumerate(model.pieces)
            if entry.type == piece_type
        }

    ids, unk_id = get_piece_ids(piece_types.NORMAL), trainer.unk_id
    if trainer.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ValueError(f"{model_path} is neither a unigram nor a byte-pair model")
    if (
        get_piece_ids(piece_types.USER_DEFINED)
        or get_piece_ids(piece_types.UNUSED)
        or any(" " in t.lstrip(" ") for t in ids)
    ):
        raise ValueError(
            f"{model_path} has user-defined or unused pieces, or pieces across words"
        )

    surfaces = {piece_id: text.encode() for text, piece_id in ids.items()}
    raw_bytes = {
        piece_id: bytes.fromhex(text[3:5])
        for text, piece_id in get_piece_ids(piece_types.BYTE).items()
    }
    surfaces |= raw_bytes | {unk_id: trainer.unk_surface.encode()}
    if trainer.model_type == TrainerSpec.BPE:
        weights, ids = _build_pair_weights(ids, scores, unk_id)
    else:
        scores[unk_id] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
        weights = UnigramWeights(scores)
    needs_normaliser = (
        normaliser_spec.precompiled_charsmap or normaliser_spec.remove_extra_whitespaces
    )
    return Vocabulary(
        trie=Trie.of(ids),
        weights=weights,
        lengths=np.array(
            [len(text) if ids.get(text) == n else 1 for n, text in enumerate(texts)]
        ),
        surfaces=pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(texts))]
        ),
        unknown=unk_id,
        byte_pieces=np.array(sorted(raw_bytes, key=raw_bytes.get), np.int32),
        leading_space=normaliser_spec.add_dummy_prefix,
        normaliser=model_bytes if needs_normaliser else None,
    )


def _build_pair_weights(
    ids: dict[str, int], scores: np.ndarray, unk_id: int
) -> tuple[PairWeights, dict[str, int]]:
    """Return the weights of a BPE model and the pieces that are reachable through merges."""
    piece_scores = {text: float(scores[piece_id]) for text, piece_id in ids.items()}
    shape = len(scores), max(map(len, ids))
    step_scores, (firsts, lasts) = np.full(shape, -np.inf, "f4"), np.full(
        (2, *shape), unk_id, "i4"
    )
    reachable_ids, merges = {}, {}
    for text, piece_id in ids.items():
        for split in range(1, len(text)):
            if text[:split] in ids and text[split:] in ids:
                merges[ids[text[:split]] * len(scores) + ids[text[split:]]] = (
                    piece_scores[text]
                )
        symbols = list(text)
        for step in range(len(text)):
            firsts[piece_id, step] = ids.get(symbols[0], unk_id)
            lasts[piece_id, step] = ids.get(symbols[-1], unk_id)
            pair_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                break
            step_scores[piece_id, step], pos = best_score, pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable_ids[text] = piece_id
    merge_scores = np.array([*merges.values(), -np.inf], "f4")
    return (
        PairWeights(
            step_scores, firsts, lasts, pd.Index(list(merges), dtype="i8"), merge_scores
        ),
        reachable_ids,
    )
