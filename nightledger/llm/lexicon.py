"""Exact, fuzzy and stem matching of words against a lexicon."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nightledger.llm.trie import NONE, Trie, code_points

# A term ending in this wildcard is a stem, and matches words that add a short suffix to it.
STEM_MARK = "*"
MAX_ENDING = 5
# Allow one edit per this many characters; shorter words would produce too many false matches.
LETTERS_PER_EDIT = 5
# Limit the batch size because each word can expand to hundreds of automaton states.
_WORDS_PER_BATCH = 2048


class Matches(NamedTuple):
    """The index of the matching term for each word and match type, or ``NONE``."""

    exact: np.ndarray
    misspelt: np.ndarray
    stem: np.ndarray


class _States(NamedTuple):
    """Product automaton states: word index, position of the next character, and trie node."""

    word: np.ndarray
    at: np.ndarray
    node: np.ndarray

    def pick(self, selector: np.ndarray) -> _States:
        return _States(self.word[selector], self.at[selector], self.node[selector])


@dataclass(frozen=True)
class Lexicon:
    """Indexed terms. An edit is an insertion, deletion, substitution or adjacent transposition."""

    words: Trie
    stems: Trie
    longest: int
    max_edits: int

    @classmethod
    def of(cls, terms: Sequence[str], max_edits: int) -> Lexicon:
        words = {
            term: i for i, term in enumerate(terms) if not term.endswith(STEM_MARK)
        }
        stems = {
            term[:-1]: i for i, term in enumerate(terms) if term.endswith(STEM_MARK)
        }
        return cls(
            Trie.of(words), Trie.of(stems), max(map(len, words), default=0), max_edits
        )

    def look_up(self, words: pa.Array) -> Matches:
        """Match each word by intersecting its Levenshtein automaton with the trie.

        States are explored in order of increasing edit distance, pruning trie branches that can no
        longer match. The term with the fewest edits is chosen, with ties broken by lowest index.
        If several stems match, the longest is chosen.
        """
        starts = range(0, max(len(words), 1), _WORDS_PER_BATCH)
        return Matches(
            *np.hstack(
                [
                    self._walk(words[start : start + _WORDS_PER_BATCH])
                    for start in starts
                ]
            )
        )

    def _walk(self, words: pa.Array) -> Matches:
        chars, offsets = code_points(words)
        lengths, ends = np.diff(offsets), offsets[1:]
        initial_states = _States(
            np.arange(len(words)), offsets[:-1], np.zeros(len(words), np.int64)
        )
        edit_limits = np.minimum(lengths // LETTERS_PER_EDIT, self.max_edits)
        edit_limits[lengths > self.longest + edit_limits] = 0
        exact, fuzzy, stem = np.full((3, len(words)), NONE)

        states = initial_states
        for edits in range(self.max_edits + 1):
            states = _follow_exact_transitions(self.words, states, chars, ends)
            accepted = states.pick(states.at == ends[states.word])
            accepted = accepted.pick(self.words.values[accepted.node] != NONE)
            accepted = accepted.pick(np.argsort(-self.words.values[accepted.node]))
            (fuzzy if edits else exact)[accepted.word] = self.words.values[
                accepted.node
            ]
            edit_limits[accepted.word] = 0
            states = _follow_edit_transitions(
                self.words, states.pick(edit_limits[states.word] > edits), chars, ends
            )

        stem_states = _follow_exact_transitions(self.stems, initial_states, chars, ends)
        suffix_lengths = ends[stem_states.word] - stem_states.at
        term_indices = self.stems.values[stem_states.node]
        is_stem_match = (
            (term_indices != NONE)
            & (suffix_lengths > 0)
            & (suffix_lengths <= MAX_ENDING)
        )
        stem[stem_states.word[is_stem_match]] = term_indices[is_stem_match]
        return Matches(exact, fuzzy, stem)


def _follow_exact_transitions(
    trie: Trie, states: _States, chars: np.ndarray, ends: np.ndarray
) -> _States:
    """Return ``states`` and all states reachable without an edit, in breadth-first order."""
    reachable = [states]
    while len(states.word):
        states = states.pick(states.at < ends[states.word])
        matched, nodes = trie.step(states.node, chars[states.at])
        states = _States(states.word[matched], states.at[matched] + 1, nodes)
        reachable.append(states)
    return _States(*map(np.concatenate, zip(*reachable)))


def _follow_edit_transitions(
    trie: Trie, states: _States, chars: np.ndarray, ends: np.ndarray
) -> _States:
    """Return the states reachable with exactly one edit."""
    parent, children = trie.children(states.node)
    deleted = _States(states.word[parent], states.at[parent], children)
    substituted, inserted = (
        source._replace(at=source.at + 1) for source in (deleted, states)
    )
    transposed = states.pick(states.at + 2 <= ends[states.word])
    for lookahead in (1, 0):
        matched, nodes = trie.step(transposed.node, chars[transposed.at + lookahead])
        transposed = transposed.pick(matched)._replace(node=nodes)
    transposed = transposed._replace(at=transposed.at + 2)
    edited = _States(
        *map(np.concatenate, zip(deleted, substituted, inserted, transposed))
    )
    return edited.pick(edited.at <= ends[edited.word])
