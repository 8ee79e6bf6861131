"""Tests for the Voronoi top-k join, using all-pairs scoring as the reference."""

import math

import numpy as np
import pyarrow.parquet as pq

from nightledger.llm import neighbours, queries
from nightledger.llm.neighbours import quantise, top_inner_products
from nightledger.operators.rows import create_small_df
from tests.llm.support import with_conflicting_columns

LONG_MAX = 2**63 - 1


def vectors(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force(query_rows, data, k=5):
    results = set()
    for query_id, query in query_rows:
        products = (
            (sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in data
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(min(score, LONG_MAX), -LONG_MAX), vec_id)
            for score, vec_id in products
        )[:k]
        results |= {
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        }
    return results


def test_clustered_data_gives_exact_results_with_limited_replication(
    large_spark, monkeypatch
):
    rng = np.random.default_rng(0)
    replication_stats = []
    centres = rng.normal(size=(8, 16))
    centres *= 2000 / np.linalg.norm(centres, axis=1, keepdims=True)
    points = centres[rng.integers(8, size=1600)] + rng.normal(size=(1600, 16))
    data = list(enumerate(points.astype(int).tolist()))
    original_tiled = neighbours._tiled

    def tiled_spy(query_df, candidate_df, tile_size):
        replication_stats.append(
            (query_df.select("group").distinct().count(), candidate_df.count())
        )
        return original_tiled(query_df, candidate_df, tile_size)

    monkeypatch.setattr(neighbours, "_tiled", tiled_spy)
    query_df = vectors(large_spark, data[::10])
    corpus_df = vectors(large_spark, data)
    result_df = top_inner_products(query_df, corpus_df, pivots=40, queries_per_tile=20)
    assert set(result_df.collect()) == brute_force(data[::10], data)
    ((num_groups, num_candidates),) = replication_stats
    assert num_groups >= 8 and num_candidates < num_groups * len(data) / 3


def test_handles_ties_zero_vectors_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-2, 3, size=(300, 3)) * rng.integers(1, 9, size=(300, 1))
    points[::3], points[1] = (4, 0, 4), 0
    data = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        vectors(spark, data), vectors(spark, data), queries_per_tile=30
    )
    assert set(result_df.collect()) == brute_force(data, data)


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    data = [(1, [2**31, 1]), (2, [2**30, 3, 7]), (3, []), (4, [-(2**62), 5]), (5, [2])]
    ignored_rows = [(None, [9]), (6, None), (7, [1, None]), (5, [2]), (5, [1])]
    df = vectors(spark, data + ignored_rows)
    assert sorted(top_inner_products(df, df).collect()) == sorted(
        brute_force(data, data)
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df).isEmpty()
        and top_inner_products(empty_df, non_empty_df).isEmpty()
    )


def test_quantise_rounds_down_and_returns_null_for_non_finite_input(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([math.nan],), ([-math.inf],), (None,)]
    actual = (
        create_small_df(spark, rows, "x array<float>").select(quantise("x")).collect()
    )
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None]


def test_nearest_embeddings_query_matches_brute_force(spark, large_data):
    rows = pq.read_table(f"{large_data}/embeddings.parquet").to_pylist()
    data = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]]) for row in rows
    ]
    expected = brute_force([row for row in data if row[0] % 50 == 0], data)
    assert set(queries.nearest_embeddings(spark, large_data).collect()) == expected
