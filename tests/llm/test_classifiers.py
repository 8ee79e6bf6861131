"""Tests for quality and toxicity scoring. All abusive and low-quality text here is synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import queries
from nightledger.llm.boosting import BoostedTrees
from nightledger.llm.lexicon import LETTERS_PER_EDIT, Lexicon
from nightledger.llm.quality import STATISTICS, QualityClassifier, document_statistics
from nightledger.llm.toxicity import fit_toxicity
from nightledger.llm.training import sample_labelled_texts
from nightledger.operators.rows import create_small_df
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_random_text,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def scores(spark, model, texts):
    df = with_conflicting_columns(documents(spark, list(enumerate(texts))))
    return [
        score for _, score in sorted(df.select("doc_id", model.score("text")).collect())
    ]


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one + other)
    costs = [
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
    ]
    if len(one) > 1 and one[:2] == other[1::-1]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(costs)


@pytest.mark.parametrize(
    ("query", "label", "threshold", "held_out_share"),
    [
        (queries.quality_scores, "quality", 0.7, 0.25),
        (queries.toxicity_scores, "toxic", 0.5, 0.2),
    ],
)
def test_held_out_recall_is_high_for_both_classes(
    spark, large_data, query, label, threshold, held_out_share
):
    labels = queries.read_table(spark, large_data, "labels")
    scored = query(spark, large_data).join(labels, "doc_id", "left").toPandas()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= threshold)).all()
    )
    assert scored.held_out.mean() == pytest.approx(held_out_share, abs=0.02)
    holdout = scored[scored.held_out]
    recalls = (holdout.predicted == holdout[label]).groupby(holdout[label]).mean()
    assert recalls[0] > 0.98 and recalls[1] > 0.93


def test_training_sample_is_bounded_and_excludes_invalid_labels(spark):
    docs = documents(spark, [(None, "x"), *((n, "x") for n in range(20))])
    invalid_labels = [(0, 0), (0, 1), (1, None), (None, 1), (99, 1), (2, 7)]
    labels = create_labels_df(
        spark, [*invalid_labels, (3, 1), *((n, 1) for n in range(3, 20))]
    )
    sample = sample_labelled_texts(docs, labels, "label", 100).collect()
    assert sorted(row.doc_id for row in sample) == list(range(3, 20))
    assert sample_labelled_texts(docs, labels, "label", 5).count() == 5


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((samples[:, 0] > 0.3) != (samples[:, 1] > -0.2)).astype(int)
    model = BoostedTrees.fit(
        samples[:2000], labels[:2000], trees=40, depth=3, learning_rate=0.3
    )
    assert np.mean((model.predict(samples[2000:]) > 0.5) == labels[2000:]) > 0.96
    margin = model.prior
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (
                2 if samples[0, features[node]] > thresholds[node] else 1
            )
        margin += leaves[node - len(features)]
    assert model.predict(samples[:1])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_document_statistics_match_expected_values(spark):
    (values,) = (
        documents(spark, [(1, "Go go go!\nab ab\nab ab")])
        .select(document_statistics("text"))
        .first()
    )
    expected = {
        "words": 7,
        "lines": 3,
        "doubled_words": 3 / 7,
        "distinct_words": 4 / 7,
        "distinct_lines": 2 / 3,
        "words_ending_in_symbols": 1 / 7,
        "upper_case": 1 / 21,
    }
    assert {name: values[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_quality_filter_scores_full_text_and_handles_edge_cases(spark):
    rng = random.Random(0)
    texts = [generate_random_text(rng, rng.randint(20, 200)) for _ in range(120)]
    texts = [
        text if n % 2 else text.replace(" ", "$$$ ") for n, text in enumerate(texts)
    ]
    labels = create_labels_df(spark, [(n, n % 2) for n in range(120)])
    model = QualityClassifier.fit(
        documents(spark, list(enumerate(texts))), labels, "label"
    )
    clean_text = texts[1]
    noisy_tail_text = f"{generate_random_text(rng, 20_000)} {'w1$$$ ' * 300_000}"
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, noisy_tail_text),
    ]
    accepted_rows = model.accepted(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted((row.doc_id for row in accepted_rows), key=str) == [1, 1, None]
    assert preserves_conflicting_columns(accepted_rows)
    assert model.accepted(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "accepted"), [([], True), ([(1, 1)], True), ([(1, 0)], False)]
)
def test_quality_classifier_handles_single_class_or_no_labels(spark, labels, accepted):
    model = QualityClassifier.fit(
        documents(spark, [(1, "a b")]), create_labels_df(spark, labels), "label"
    )
    assert [score > 0.7 for score in scores(spark, model, ["c d", None])] == [
        accepted,
        False,
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=12, unique=True),
    st.lists(st.text("abéx", min_size=1, max_size=11), max_size=30),
)
def test_lexicon_finds_nearest_term_within_max_edit_distance(terms, words):
    words += [term[1::-1] + term[2:-1] for term in terms]
    matches = Lexicon.of(terms, max_edits=2).look_up(pa.array(words, pa.string()))
    for word, exact, misspelt in zip(words, matches.exact, matches.misspelt):
        distances = (
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        )
        edits, nearest = min(distances, default=(99, -1))
        assert exact == (nearest if edits == 0 else -1)
        assert misspelt == (
            nearest if 0 < edits <= len(word) // LETTERS_PER_EDIT else -1
        )


def test_toxicity_flags_misspelt_abuse_but_not_quotations(spark):
    empty_training_data = documents(spark, []), create_labels_df(spark, [])
    scorer = fit_toxicity(
        *empty_training_data, "label", known_terms=["Blockhead", "nitwit", "Tölpel"]
    )
    abuse = [
        f"You are a {word}!"
        for word in "BLOCKHEAD blokhead nitiwt n*twit n1twit".split()
    ]
    abuse += ["you…TÖLLPEL😀", f"{'plain prose ' * 200_000} you nitwit, you blockhead"]
    mentions = [
        'Kim shouted "you blockhead" and left',
        "«nitwit», “you nitwit”",
        "the word nitwit",
    ]
    harmless = [None, "", "you are a blackbird", "you are a blackbird"]
    actual = scores(spark, scorer, abuse + mentions + harmless)
    assert [score >= 0.5 for score in actual] == [True] * len(abuse) + [False] * 7
    assert set(actual[-4:]) == {min(actual)} and scores(spark, scorer, []) == []


def test_toxicity_does_not_learn_rare_words_from_duplicated_document(spark):
    rng = random.Random(1)
    texts = [
        generate_random_text(rng, 60, 300) + " nitwit blockhead" * (n % 5 == 0)
        for n in range(200)
    ]
    texts += [f"{texts[0]} heliotrope"] * 50
    labels = create_labels_df(
        spark, [(n, int("nitwit" in text)) for n, text in enumerate(texts)]
    )
    docs = documents(spark, [*enumerate(texts), (None, "x"), (1, None)])
    scorer = fit_toxicity(with_conflicting_columns(docs), labels, "label")
    assert {term for term in scorer.terms if term.isalnum()} == {"nitwit", "blockhead"}
    actual = scores(
        spark, scorer, ["a nitwitt and a blokhead", "heliotrope heliotrope"]
    )
    assert actual[0] > 0.5 > actual[1]
