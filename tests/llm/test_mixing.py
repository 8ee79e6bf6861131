"""Tests for source mixing: per-source target sizes and sampling to meet them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightledger.llm import queries
from nightledger.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from nightledger.operators.rows import create_small_df
from tests.llm.support import (
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)


def create_corpus_df(spark, rows):
    docs = create_small_df(spark, rows, "doc_id long, source string, text string")
    return with_conflicting_columns(docs)


def test_weights_follow_code_point_order_across_partitions(hot_spark):
    names = [
        *sorted([*(f"s{n}" for n in range(40)), "", "Z", "é", "\uffee", "😀"]),
        None,
    ]
    docs = create_corpus_df(hot_spark, [(0, name, "") for name in names[::-1] * 2])
    expected = {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == expected


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 200, "c": 90, "d": 0, None: 100}
    docs = create_corpus_df(
        spark, [(n, name, "w " * size) for n, (name, size) in enumerate(sizes.items())]
    )
    # With a 600-word budget and weights 3, 1, 2, 3, 1, a and d are capped in round 1, c in round 2.
    targets = dict(queries.standard_mix(docs).select("source", "target").collect())
    assert targets == {"a": 20, "b": 200, "c": 180, "d": 0, None: 200}


def test_sampling_meets_targets_and_is_independent_of_partitioning(spark, large_spark):
    rng = random.Random(0)
    rows = [(n, "aabc"[n % 4], "w " * rng.randint(1, 30)) for n in range(4000)]

    def run_mix(session, num_partitions):
        docs = create_corpus_df(session, rows).repartition(num_partitions)
        weights = create_small_df(
            session, [("a", 1), ("b", 4), ("x", 9)], "source string, weight int"
        )
        plan = plan_mix(docs, weights)
        return plan.collect(), Counter(
            row.doc_id for row in mix_sources(docs, plan).collect()
        )

    plan, copy_counts = run_mix(spark, 2)
    assert copy_counts == run_mix(large_spark, 7)[1]
    for source in plan:
        doc_stats = [
            (copy_counts[n], len(text) // 2)
            for n, name, text in rows
            if name == source.source
        ]
        assert {count for count, _ in doc_stats} <= {
            int(source.rate),
            int(source.rate) + 1,
        }
        assert sum(count * size for count, size in doc_stats) == pytest.approx(
            source.target, rel=0.01
        )


def test_mix_handles_nulls_duplicate_rows_and_long_texts(spark):
    rows = [
        (None, None, "a b"),
        (1, None, None),
        (2, None, ""),
        *[(3, None, "w\t" * 300_000)] * 2,
    ]
    docs = create_corpus_df(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), total_share=2)
    assert plan.select("source_size", "rate").collect() == [(600_002, 2)]
    mixed = mix_sources(docs, plan).collect()
    assert Counter(row[:3] for row in mixed) == Counter(
        rows * 2
    ) and preserves_conflicting_columns(mixed)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    docs = create_corpus_df(spark, rows)
    assert mix_sources(docs, queries.standard_mix(docs)).collect() == []


def test_source_mix_query_covers_all_documents_and_meets_targets(
    spark, medium_data, sample_texts
):
    mix = queries.source_mix(spark, medium_data)
    sizes = {doc_id: len(split_words(text)) for doc_id, text in sample_texts}
    assert dict(mix.select("doc_id", "size").collect()) == sizes
    assert mix.filter("taken > 2 * size").isEmpty()
    sources = (
        mix.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert all(row.taken == pytest.approx(row.target, rel=0.06) for row in sources)
