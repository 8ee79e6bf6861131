"""Tests for MinHash near-duplicate detection, using an all-pairs comparison as the reference."""

import random

import numpy as np
import pyarrow as pa

from nightledger.llm import queries, set_links
from nightledger.llm.minhash import MinHash
from nightledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from nightledger.operators.rows import create_small_df
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_overlapping_docs,
    generate_random_text,
    reference_near_duplicate_components,
    with_conflicting_columns,
)


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_random_text(rng, 1)
    return " ".join(words)


def generate_near_duplicate_docs(seed):
    """Generate edit chains, variants near the similarity threshold and texts sharing a passage."""
    rng = random.Random(seed)
    texts = [generate_random_text(rng, 120)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    original = generate_random_text(rng, 100)
    passage = generate_random_text(rng, 60)
    texts += [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(60)]
    texts += [
        f"{passage} {generate_random_text(rng, rng.randint(2, 40))}" for _ in range(120)
    ]
    texts += [
        f"{texts[-1]} end",
        texts[-2].upper(),
        "É a",
        "é a",
        "a b c d",
        "A  b\nc d",
        "a b c",
    ]
    return list(zip(rng.sample(range(1000, 9000), len(texts)), texts))


def collect_components(spark, rows, **options):
    results = near_duplicate_groups(documents(spark, rows), **options).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in results)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in results}


def test_components_match_brute_force(large_spark):
    rows = generate_near_duplicate_docs(1) + generate_overlapping_docs(1)
    assert collect_components(large_spark, rows) == reference_near_duplicate_components(
        rows
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(2)
    prefix = generate_random_text(rng, 120_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "k l m n o p"),
        (4, "k l m n o p q"),
        (5, prefix),
        (6, f"{prefix} {generate_random_text(rng, 30_000)}"),
        (7, f"{prefix} {generate_random_text(rng, 50_000)}"),
    ]
    assert [
        component
        for _, (_, component) in sorted(collect_components(spark, rows).items())
    ] == [1, 1, 3, 4, 5, 5, 7]


def test_exact_search_alone_finds_all_components_over_multiple_rounds(
    spark, monkeypatch
):
    monkeypatch.setattr(set_links, "_MEETINGS_PER_ROW", 1)
    rows = generate_near_duplicate_docs(3)
    packed_shingles = (
        MinHash().shingle_sets(pa.array([text for _, text in rows])).to_pylist()
    )
    shingle_rows = [
        (doc_id, doc_id, len(shingles) // 8, shingles)
        for (doc_id, _), shingles in zip(rows, packed_shingles)
    ]
    shingles_df = create_small_df(
        spark, shingle_rows, "doc long, component long, size long, shingles binary"
    )
    expected = {
        doc: component
        for doc, (_, component) in reference_near_duplicate_components(rows).items()
        if doc != component
    }
    assert dict(set_links.merge_components(shingles_df, 75).collect()) == expected


def test_candidate_pairs_are_bounded_for_large_component_and_shared_passage(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(4), []
    original = generate_random_text(rng, 150)
    passage = generate_random_text(rng, 70)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1000)] + [
        original
    ] * 1000
    texts += [f"{passage} {generate_random_text(rng, 30)}" for _ in range(1000)]
    original_confirmed_links = set_links.confirmed_links

    def confirmed_links_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed_links(pairs, *args)

    monkeypatch.setattr(
        "nightledger.llm.near_duplicates.confirmed_links", confirmed_links_spy
    )
    monkeypatch.setattr(set_links, "confirmed_links", confirmed_links_spy)
    actual = collect_components(spark, list(enumerate(texts)))
    assert len({component for _, component in actual.values()}) == 1001
    assert sum(pair_counts) < 10 * len(texts)


def test_densified_bin_collision_rate_approximates_jaccard_similarity():
    rng = random.Random(5)
    texts = [generate_random_text(rng, 16, 10**9).split() for _ in range(300)]
    compute_signatures = MinHash(bands=128, bins_per_band=1).signatures
    full_buckets, prefix_buckets = (
        compute_signatures(pa.array([" ".join(words[:end]) for words in texts]))
        .field("buckets")
        .flatten()
        for end in (16, 13)
    )
    assert (
        abs(np.mean(full_buckets.to_numpy() == prefix_buckets.to_numpy()) - 9 / 12)
        < 0.02
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_edge_cases(spark):
    text = generate_random_text(random.Random(6), 50)
    expected = [
        (1, text),
        (None, text),
        (3, text),
        (3, "other"),
        (4, None),
        (5, ""),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*expected, (1, text), (2, f"{text} more")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        rows
    )


def test_empty_input_has_no_components(spark):
    assert collect_components(spark, []) == {}


def test_near_duplicate_query_matches_brute_force(spark, medium_data, sample_texts):
    assert set(queries.near_duplicate_components(spark, medium_data).collect()) == {
        (doc_id, size, component, doc_id == component)
        for doc_id, (size, component) in reference_near_duplicate_components(
            sample_texts
        ).items()
    }
