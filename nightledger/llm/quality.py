"""Document quality scoring with histogram gradient-boosted trees over full-text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from nightledger.llm.arrays import GOLDEN_GAMMA, changes, list_array, parent_indices
from nightledger.llm.boosting import BoostedTrees
from nightledger.llm.texts import Texts, make_text_udf
from nightledger.llm.training import sample_labelled_texts

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]-",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "beyond_ascii": bytes(range(128, 256)),
}

STATISTICS = (
    "words",
    "lines",
    "bytes_per_word",
    "words_per_line",
    "short_words",
    "long_words",
    "words_ending_in_symbols",
    "doubled_words",
    "distinct_words",
    "distinct_word_pairs",
    "distinct_lines",
    *_BYTE_KINDS,
)


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a document from 0 to 1 using only its text. Higher scores indicate class 1.

    Null texts and texts with no words score 0. Identical texts get identical scores, and long texts
    are never truncated.
    """

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        *,
        max_training_rows: int = 40_000,
        trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.2,
    ) -> QualityClassifier:
        """Train on at most ``max_training_rows`` labelled documents.

        Features are computed on the executors, so the text is never collected. Null ids and null or
        conflicting labels are ignored, and duplicate rows count once. With a single class, every
        text with words gets that class; with no labels, it defaults to class 1 (not rejected).
        """
        sample_df = sample_labelled_texts(docs, labels, label, max_training_rows)
        features_df = sample_df.withColumn(
            "text", document_statistics("text")
        ).distinct()
        table = features_df.orderBy("doc_id", "text").limit(max_training_rows).toArrow()
        features = (
            table["text"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(STATISTICS))
        )
        return cls(
            BoostedTrees.fit(
                features, table["label"].to_numpy(), trees, depth, learning_rate
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the quality score for a text column."""
        trees = self.trees

        def quality_score(column: pa.Array) -> pa.Array:
            features = _compute_statistics(column)
            return pa.array(
                trees.predict(features) * (features[:, STATISTICS.index("words")] > 0)
            )

        return make_text_udf(quality_score, "double")(text)

    def accepted(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``. Columns are unchanged."""
        return docs.filter(self.score("text") >= threshold)


def document_statistics(text: Column | str) -> Column:
    """Return a text's ``STATISTICS`` as an array. All but the first four are ratios in [0, 1]."""

    def statistics(column: pa.Array) -> pa.Array:
        return list_array(
            _compute_statistics(column).ravel(),
            np.arange(len(column) + 1) * len(STATISTICS),
        )

    return make_text_udf(statistics, "array<double>")(text)


def _compute_statistics(column: pa.Array) -> np.ndarray:
    texts = Texts.of(column)
    words, lines = texts.words(), texts.lines()
    hashes = words.hashes()
    row_idx = parent_indices(words.counts)
    prev_hashes = np.where(changes(row_idx), np.uint64(0), np.roll(hashes, 1))
    last_bytes = texts.data[words.starts + words.lengths - 1]
    is_symbol = np.isin(
        np.arange(256), list(_BYTE_KINDS["symbols"] + _BYTE_KINDS["exclamations"])
    )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_idx, values, len(column)) / np.maximum(words.counts, 1)

    doc_bytes = np.split(texts.data, texts.offsets[1:-1])
    byte_ratios = np.stack(
        [np.bincount(doc, minlength=256) / max(len(doc), 1) for doc in doc_bytes]
    )
    features = {
        "words": words.counts,
        "lines": lines.counts,
        "bytes_per_word": average_over_words(words.lengths),
        "words_per_line": words.counts / np.maximum(lines.counts, 1),
        "short_words": average_over_words(words.lengths <= 3),
        "long_words": average_over_words(words.lengths > 20),
        "words_ending_in_symbols": average_over_words(is_symbol[last_bytes]),
        "doubled_words": average_over_words(hashes == prev_hashes),
        "distinct_words": _distinct_ratio(hashes, words.counts),
        "distinct_word_pairs": _distinct_ratio(
            hashes + prev_hashes * GOLDEN_GAMMA, words.counts
        ),
        "distinct_lines": _distinct_ratio(lines.hashes(), lines.counts),
        **{
            kind: byte_ratios[:, list(members)].sum(axis=1)
            for kind, members in _BYTE_KINDS.items()
        },
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _distinct_ratio(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    row_idx = parent_indices(counts)
    sorted_keys = np.sort(row_idx.view(np.uint64) << 44 | hashes >> 20)
    return np.bincount(row_idx, changes(sorted_keys), len(counts)) / np.maximum(
        counts, 1
    )
