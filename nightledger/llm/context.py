"""Word tokenization and context weighting for quoted, reported or directly addressed terms."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import binary_array, lengths_to_offsets
from nightledger.llm.texts import Slices, Texts

_WORD_BYTES = [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
# Masking characters, treated as part of a word when they have a word character on both sides.
_MASK_BYTES = list(b"*@$!#")
# Opening and closing double quotation marks.
_QUOTES = '"“”„«»'
# UTF-8 prefix and byte length of non-word characters: Latin-1 symbols, punctuation and emoji.
_SYMBOL_LENGTH_BY_PREFIX = {b"\xc2": 2, b"\xe2\x80": 3, b"\xe3\x80": 3, b"\xf0\x9f": 4}


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on non-alphanumeric characters. Word ``i`` is ``distinct[codes[i]]``."""

    texts: Texts
    words: Slices
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, column: pa.Array) -> TokenizedTexts:
        """Tokenize a column of valid UTF-8 texts. The words in ``distinct`` are lowercased."""
        texts = Texts.of(column)
        byte_classes = np.zeros(256, np.uint8)
        byte_classes[_WORD_BYTES], byte_classes[_MASK_BYTES] = 1, 2
        byte_classes = byte_classes[texts.data]
        in_word = byte_classes == 1
        for prefix, length in _SYMBOL_LENGTH_BY_PREFIX.items():
            in_word[_find(texts.data, prefix)[:, None] + np.arange(length)] = False
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[texts.offsets] = True
        is_mask_char = (byte_classes == 2) > (is_boundary[:-1] | is_boundary[1:])
        in_word[1:-1] |= is_mask_char[1:-1] & in_word[:-2] & in_word[2:]
        words = texts.runs(in_word)
        encoded = binary_array(
            texts.data[in_word], lengths_to_offsets(words.lengths)
        ).dictionary_encode()
        distinct = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
        return cls(texts, words, encoded.indices.to_numpy(), distinct)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text that contains each word."""
        return np.searchsorted(self.words.offsets, word_indices, "right") - 1

    def places_of(self, terms: tuple[str, ...]) -> np.ndarray:
        """Return the indices of the words that match any of ``terms``."""
        is_match = pc.is_in(self.distinct, pa.array(terms, pa.string()))
        return np.flatnonzero(is_match.to_numpy(zero_copy_only=False)[self.codes])


@dataclass(frozen=True)
class ContextWindow:
    """Multipliers that adjust a term's weight based on its context.

    A term inside quotation marks on one line, or shortly after a reporting word, is treated as
    mentioned rather than used. A term near an addressing word is treated as directed at someone.
    """

    words: int = 4
    quoted: float = 0.1
    reported: float = 0.3
    addressed: float = 2.0
    reporting_words: tuple[str, ...] = (
        "said",
        "says",
        "wrote",
        "called",
        "word",
        "words",
        "term",
    )
    addressing_words: tuple[str, ...] = ("you", "your", "yours", "yourself")

    def factors(
        self, tokenized: TokenizedTexts, word_indices: np.ndarray
    ) -> np.ndarray:
        """Return the weight multiplier for each word. Windows never cross text boundaries."""
        row = tokenized.rows_of(word_indices)
        offsets = tokenized.words.offsets
        start = np.maximum(word_indices - self.words, offsets[row])
        end = np.minimum(word_indices + self.words + 1, offsets[row + 1])
        is_reported = (
            _count_between(
                tokenized.places_of(self.reporting_words), start, word_indices
            )
            > 0
        )
        is_addressed = (
            _count_between(tokenized.places_of(self.addressing_words), start, end) > 0
        )

        lines = tokenized.texts.lines()
        word_starts = tokenized.words.starts[word_indices]
        line = np.searchsorted(lines.starts, word_starts, "right") - 1
        quote_offsets = np.sort(
            np.concatenate([_find(lines.data, quote.encode()) for quote in _QUOTES])
        )
        has_opening_quote = (
            _count_between(quote_offsets, lines.starts[line], word_starts) % 2 == 1
        )
        has_closing_quote = (
            _count_between(
                quote_offsets, word_starts, lines.starts[line] + lines.lengths[line]
            )
            > 0
        )
        return np.select(
            [has_opening_quote & has_closing_quote, is_reported, is_addressed],
            [self.quoted, self.reported, self.addressed],
            1.0,
        )


def _find(data: np.ndarray, pattern: bytes) -> np.ndarray:
    matches = np.flatnonzero(data[: max(len(data) - len(pattern) + 1, 0)] == pattern[0])
    for offset, byte in enumerate(pattern[1:], start=1):
        matches = matches[data[matches + offset] == byte]
    return matches


def _count_between(
    places: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.searchsorted(places, ends) - np.searchsorted(places, starts)
