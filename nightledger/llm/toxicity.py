"""Lexicon-based toxicity scoring with fuzzy matching and context weighting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import list_array
from nightledger.llm.boosting import sigmoid
from nightledger.llm.context import ContextWindow, TokenizedTexts
from nightledger.llm.corpus import checkpoint_pass
from nightledger.llm.lexicon import MAX_ENDING, STEM_MARK, Lexicon
from nightledger.llm.minhash import SIGNATURE_SCHEMA, MinHash
from nightledger.llm.texts import make_text_udf, iter_text_batches
from nightledger.llm.training import sample_labelled_texts
from nightledger.operators.ordered import top_n_per_key

_MIN_STEM_LENGTH = 3
_MAX_TERM_LENGTH = 30
# The log-likelihood ratio at which a term is equally likely to be predictive or to be one of the
# many rare words that appear in toxic documents by chance.
_EVIDENCE_THRESHOLD = 7.0
# Prior coefficients in log-odds: the intercept, then the count and density of terms and of stems.
_PRIOR = (-4.0, 3.0, 1.5, 1.0, 1.0)
_PRIOR_STRENGTH = 0.3
_NEWTON_STEPS = 50
_MAX_BATCH_BYTES = 2 << 20
# Weight variants: 0 leaves out one clean document, 1 leaves out one toxic document, 2 uses all.
_AS_LEARNED = 2


@dataclass(frozen=True)
class ToxicityScorer:
    """Scores a text from 0 to 1 using only its content. Higher means more likely toxic.

    Texts are never truncated. A text with no matching terms, including a null or empty one, gets
    the minimum score. Identical texts get identical scores.
    """

    terms: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    misspelling_trust: np.ndarray
    context: ContextWindow
    coefficients: np.ndarray = field(default_factory=lambda: np.array(_PRIOR))

    def score(self, text: Column | str) -> Column:
        """Return the toxicity score for a text column."""

        def toxicity_score(texts: pa.Array) -> pa.Array:
            features = self.evidence(texts, np.full(len(texts), _AS_LEARNED))
            return pa.array(sigmoid((features * self.coefficients).sum(axis=1)))

        return make_text_udf(toxicity_score, "double", _MAX_BATCH_BYTES)(
            F.make_valid_utf8(text)
        )

    def evidence(self, texts: pa.Array, variants: np.ndarray) -> np.ndarray:
        """Build the feature matrix, using the weight variant specified for each text."""
        tokenized = TokenizedTexts.of(texts)
        matches = self.lexicon.look_up(tokenized.distinct)
        hits = np.flatnonzero((np.max(matches, axis=0) >= 0)[tokenized.codes])
        row = tokenized.rows_of(hits)
        factors = self.context.factors(tokenized, hits)
        exact, fuzzy, stem = (term_ids[tokenized.codes[hits]] for term_ids in matches)
        word_weights = self.weights[variants[row], exact]
        word_weights += (
            self.weights[variants[row], fuzzy] * self.misspelling_trust[fuzzy]
        )
        stem_weights = self.weights[variants[row], stem] * (1 - word_weights)
        length_norm = (tokenized.words.counts + 100) / 100
        totals = [
            np.bincount(row, w * factors, len(texts))
            for w in (word_weights, stem_weights)
        ]
        features = [
            np.log1p(total / scale) for total in totals for scale in (1, length_norm)
        ]
        return np.column_stack([np.ones(len(texts)), *features])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    known_terms: Sequence[str] = (),
    max_training_rows: int = 12_000,
    max_terms: int = 2000,
    max_edits: int = 1,
    context: ContextWindow = ContextWindow(),
) -> ToxicityScorer:
    """Fit a lexicon and scoring coefficients on at most ``max_training_rows`` documents.

    The lexicon contains ``known_terms`` plus up to ``max_terms`` words and stems that occur mostly
    in toxic documents. A term's fuzzy matches are down-weighted if they occur in clean documents.

    Null ids and null or conflicting labels are ignored. Exact and near duplicates count once, as
    their rare words would otherwise look predictive. If either class is missing, only
    ``known_terms`` are used.
    """
    sample = _deduplicate_sample(
        sample_labelled_texts(docs, labels, label_col, max_training_rows)
    )
    batch_counts = sample.mapInArrow(
        _term_counts, "term string, clean long, toxic long"
    )
    counts = batch_counts.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic"))
    )
    counts = checkpoint_pass(counts, "terms")
    base_rate = sample.agg(F.avg("label")).first()[0] or 0.0

    weights = (
        _fit_term_weights(counts, base_rate, max_terms) if 0 < base_rate < 1 else {}
    )
    weights |= {term.lower(): np.ones(3) for term in known_terms}
    lexicon = Lexicon.of(list(weights), max_edits)
    # The trailing zero column is the weight for ``NONE`` (no match).
    weight_matrix = np.column_stack([*weights.values(), np.zeros(3)])
    confidence = _estimate_fuzzy_match_confidence(
        counts, lexicon, weight_matrix.shape[1]
    )
    scorer = ToxicityScorer(tuple(weights), lexicon, weight_matrix, confidence, context)
    return (
        _calibrate_scorer(scorer, sample, max_training_rows)
        if 0 < base_rate < 1
        else scorer
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    minhash = MinHash(bands=3, bins_per_band=1)
    signature_udf = make_text_udf(minhash.signatures, SIGNATURE_SCHEMA)
    sample = sample.withColumn("buckets", signature_udf("text")["buckets"])
    for band in range(minhash.bands):
        bucketed = sample.withColumn("bucket", F.col("buckets")[band])
        sample = top_n_per_key(
            bucketed, ["label", "bucket"], ["doc_id", "text"], 1, "place"
        )
    return checkpoint_pass(
        sample.selectExpr("make_valid_utf8(text) AS text", "label"), "sample"
    )


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the clean and toxic document frequencies of each word and stem, per batch."""
    for batch in batches:
        for rows in iter_text_batches(batch["text"], _MAX_BATCH_BYTES):
            tokenized, counts = TokenizedTexts.of(batch["text"][rows]), (
                Counter(),
                Counter(),
            )
            forms = [_word_and_stems(word) for word in tokenized.distinct.to_pylist()]
            documents = np.split(tokenized.codes, tokenized.words.offsets[1:-1])
            for codes, label in zip(documents, batch["label"][rows].to_pylist()):
                counts[label].update(
                    {form for code in set(codes.tolist()) for form in forms[code]}
                )
            terms = list(counts[0].keys() | counts[1].keys())
            doc_freqs = (
                pa.array([counter[t] for t in terms], pa.int64()) for counter in counts
            )
            columns = [pa.array(terms, pa.string()), *doc_freqs]
            yield pa.record_batch(columns, ["term", "clean", "toxic"])


def _word_and_stems(word: str) -> list[str]:
    ends = range(max(len(word) - MAX_ENDING, _MIN_STEM_LENGTH), len(word))
    return (
        [word, *(word[:end] + STEM_MARK for end in ends)]
        if len(word) <= _MAX_TERM_LENGTH
        else []
    )


def _fit_term_weights(
    counts: DataFrame, base_rate: float, limit: int
) -> dict[str, np.ndarray]:
    """Weight each term by its toxic document rate, discounted if it could be due to chance."""
    candidates = counts.filter(
        f"toxic > 2 AND toxic / (toxic + clean) > {(1 + base_rate) / 2}"
    )
    top_terms = (
        candidates.orderBy(F.expr("clean - toxic"), "term").limit(limit).toArrow()
    )
    clean = np.maximum(top_terms["clean"].to_numpy()[:, None] - [1, 0, 0], 0)
    toxic = top_terms["toxic"].to_numpy()[:, None] - [0, 1, 0]
    toxic_rate = toxic / (toxic + clean)
    clean_rate = np.where(clean > 0, 1 - toxic_rate, 1)
    llr = toxic * np.log(toxic_rate / base_rate) + clean * np.log(
        clean_rate / (1 - base_rate)
    )
    return dict(
        zip(
            top_terms["term"].to_pylist(),
            toxic_rate * sigmoid(llr - _EVIDENCE_THRESHOLD),
        )
    )


def _estimate_fuzzy_match_confidence(
    counts: DataFrame, lexicon: Lexicon, size: int
) -> np.ndarray:
    """Estimate each term's fuzzy match confidence from the toxic rate of its misspellings."""

    def fuzzy_match(words: pa.Array) -> pa.Array:
        return pa.array(lexicon.look_up(words).misspelt)

    words = counts.filter(~F.col("term").endswith(STEM_MARK))
    matches = words.withColumn(
        "term", make_text_udf(fuzzy_match, "long", _MAX_BATCH_BYTES)("term")
    )
    totals = matches.groupBy("term").agg(F.sum("toxic"), F.sum("clean"))
    confidence = np.ones(size)
    for term_id, toxic, clean in totals.collect():
        confidence[term_id] = ((toxic + 1) / (toxic + clean + 1)) ** 2
    return confidence


def _calibrate_scorer(
    scorer: ToxicityScorer, sample: DataFrame, limit: int
) -> ToxicityScorer:
    """Fit the coefficients by logistic regression, regularised towards the prior.

    Feature coefficients are non-negative, so a match never lowers a score. Features use
    leave-one-out weights, so each training document is treated as unseen.
    """

    def leave_one_out_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        batch_features = scorer.evidence(texts, labels.to_numpy())
        return list_array(
            batch_features.ravel(), np.arange(len(texts) + 1) * len(_PRIOR)
        )

    features_udf = make_text_udf(
        leave_one_out_features, "array<double>", _MAX_BATCH_BYTES
    )
    features_df = sample.select(
        features_udf("text", "label").alias("evidence"), "label"
    )
    table = (
        checkpoint_pass(features_df, "evidence")
        .orderBy("evidence", "label")
        .limit(limit)
        .toArrow()
    )
    features = (
        table["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, len(_PRIOR))
    )
    labels = table["label"].to_numpy()
    coefficients = np.array(_PRIOR)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probs) - _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(gradient))
        is_free = (coefficients != 0) | (gradient > 0)
        step = np.linalg.solve(hessian[is_free][:, is_free], gradient[is_free])
        coefficients[is_free] += step / max(np.abs(step).max(), 1)
        coefficients[1:] = np.maximum(coefficients[1:], 0)
    return replace(scorer, coefficients=coefficients)
