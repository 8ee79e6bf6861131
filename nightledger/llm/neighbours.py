"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

An extra dimension maps all vectors onto the unit sphere, where the nearest neighbour has the
highest inner product. Queries and data are assigned to the cell of their nearest pivot. Per-cell
statistics bound the distance to a query's k-th neighbour, and the triangle inequality limits
replication of each data row to the groups of query cells that could need it. Each group is then
scored exactly in tiles of bounded size. Pruning is ineffective on unclustered data, where the join
costs as much as a block nested loop scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    expand_ranges,
    list_lengths,
    parent_indices,
    struct_array,
)
from nightledger.llm.corpus import checkpoint_pass, shuffle_partitions, sample_by_hash
from nightledger.operators.ordered import top_n_per_key
from nightledger.operators.rows import create_small_df

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
_DATA_PER_TILE = 32_768
_SCORES_PER_BATCH = 1 << 21
# Limits the size of the broadcast bounds table, which has at most one row per pair of pivots.
_MAX_PIVOTS = 1024
# Well above the rounding error of a distance on the unit sphere.
_TOLERANCE = 1e-5
_LONG = np.iinfo(np.int64)


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    pivots: int = 256,
    queries_per_tile: int = 2048,
) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches the row with its own id, and ties go to the smaller id. If there are fewer than
    ``k`` candidates, all are returned. An empty input produces an empty result.

    Rows with a null id, vector or component are dropped. Duplicate ids keep the greatest vector.
    Shorter vectors are zero-padded, and scores are clamped to the range of a long.
    """
    spark = queries.sparkSession
    queries = _prepare_vectors(queries)
    data = _prepare_vectors(data)
    if queries.isEmpty() or data.isEmpty():
        return create_small_df(spark, [], _RESULT_SCHEMA)
    partitioner = _SpherePartitioner(
        *_compute_scale_and_pivots(queries, data, min(pivots, _MAX_PIVOTS))
    )
    queries = checkpoint_pass(
        partitioner.with_cells(queries, are_queries=True), "queries"
    )
    data = checkpoint_pass(partitioner.with_cells(data, are_queries=False), "data")

    groups, bounds = _plan(queries, data, partitioner.pivots, k, queries_per_tile)
    query_df = queries.join(F.broadcast(spark.createDataFrame(groups)), "cell")
    replicated_df = data.join(F.broadcast(spark.createDataFrame(bounds)), "cell")
    query_df, candidate_df = _tiled(
        query_df, replicated_df.filter("distance >= least"), queries_per_tile
    )

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        columns = np.hstack(
            [np.zeros((3, 0), np.int64), *_top_k_in_tile(tile_queries, tile_data, k)]
        )
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    tiles = query_df.groupBy("group", "block", "shard").cogroup(
        candidate_df.groupBy("group", "block", "shard")
    )
    scored_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    ranked_df = top_n_per_key(
        scored_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _SpherePartitioner:
    greatest_norm: float
    pivots: np.ndarray

    def with_cells(self, df: DataFrame, are_queries: bool) -> DataFrame:
        """Add each row's nearest pivot as ``cell``, and the ``distance`` to that pivot."""

        def nearest_pivot(vectors: pa.Array) -> pa.Array:
            matrix = _to_matrix(vectors, self.pivots.shape[1] - 1)
            lifted = _lift_to_unit_sphere(
                matrix, None if are_queries else self.greatest_norm
            )
            distances = _compute_pivot_distances(lifted, self.pivots)
            return struct_array(
                cell=distances.argmin(axis=1), distance=distances.min(axis=1)
            )

        assignment = F.arrow_udf(nearest_pivot, "cell long, distance double")("vector")
        return df.withColumn("place", assignment).select("vec_id", "vector", "place.*")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return checkpoint_pass(
        valid_df.groupBy("vec_id").agg(F.expr("max(vector) AS vector")), "vectors"
    )


def _compute_scale_and_pivots(
    queries: DataFrame, data: DataFrame, n_pivots: int
) -> tuple[float, np.ndarray]:
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    width, max_norm = data.selectExpr("max(size(vector))", f"max({norm_expr})").first()
    sample_df = sample_by_hash(queries.select("vector").distinct(), "vector", n_pivots)
    pivots = _to_matrix(sample_df.toArrow()["vector"].combine_chunks(), width)
    return max_norm or 1.0, _lift_to_unit_sphere(pivots, None)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``width``. Dropped components would only multiply zeros."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), np.int64)
    matrix[parent_indices(lengths), expand_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix[:, :width]


def _lift_to_unit_sphere(matrix: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Scale data by ``max_norm`` and augment it to unit norm; normalise queries individually."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    if max_norm is None:
        return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
    extra_component = np.sqrt(np.maximum(1 - (norms / max_norm) ** 2, 0))
    return np.hstack([matrix / max_norm, extra_component])


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _plan(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int, group_size: int
) -> tuple[pa.Table, pa.Table]:
    """Group the query cells and compute a candidate's minimum pivot distance per group and cell."""
    summary = (
        queries.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cells, counts, radii = (column.to_numpy() for column in summary.columns)
    # Take k + 1 rows, because one of them may be the query itself.
    distances_df = data.select("cell", "distance")
    closest = top_n_per_key(
        distances_df, ["cell"], ["distance"], k + 1, "place"
    ).toArrow()
    pivot_distances = _compute_pivot_distances(pivots[cells], pivots)
    upper_bounds = np.sort(
        pivot_distances[:, closest["cell"].to_numpy()] + closest["distance"].to_numpy()
    )
    knn_radii = radii + (upper_bounds[:, k] if len(closest) > k else np.inf)
    lower_bounds = pivot_distances - (radii + knn_radii + _TOLERANCE)[:, None]

    cell_groups, bounds = np.full(len(cells), -1), []
    while len(unassigned := np.flatnonzero(cell_groups < 0)):
        nearby = unassigned[
            np.argsort(pivot_distances[unassigned, cells[unassigned[0]]], kind="stable")
        ]
        members = nearby[
            : max(np.searchsorted(counts[nearby].cumsum(), group_size, "right"), 1)
        ]
        cell_groups[members] = len(bounds)
        bounds.append(lower_bounds[members].min(axis=0))
    group, cell = np.indices((len(bounds), len(pivots))).reshape(2, -1)
    return (
        pa.table({"cell": cells, "group": cell_groups}),
        pa.table({"cell": cell, "group": group, "least": np.concatenate(bounds)}),
    )


def _tiled(
    asked: DataFrame, needed: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each group's queries into blocks and its candidates into shards.

    Partitioning by id rather than by location avoids skew when many rows share the same vector.
    """
    spark = asked.sparkSession
    query_counts, data_counts = (
        dict(df.groupBy("group").count().collect()) for df in (asked, needed)
    )
    blocks = {group: -(-count // block_size) for group, count in query_counts.items()}
    min_shards = -(-shuffle_partitions(spark) // sum(blocks.values()))
    shapes = [
        (g, blocks[g], max(-(-count // _DATA_PER_TILE), min_shards))
        for g, count in data_counts.items()
    ]

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        shapes_df = create_small_df(spark, shapes, "group long, blocks int, shards int")
        return df.join(F.broadcast(shapes_df), "group").selectExpr(
            "int(group) AS group",
            f"pmod(hash(vec_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replica_axis}s - 1)) AS {replica_axis}",
            "vec_id",
            "vector",
        )

    return assign_tiles(asked, "block", "shard"), assign_tiles(needed, "shard", "block")


def _top_k_in_tile(queries: pa.Table, data: pa.Table, k: int) -> Iterator[np.ndarray]:
    """Yield a tile's top-k matches as arrays with three rows: query ids, data ids and scores."""
    if not len(queries) or not len(data):
        return
    data = data.sort_by("vec_id")
    vectors = data["vector"].combine_chunks()
    width = list_lengths(vectors).max()
    query_matrix, data_matrix = _to_matrix(
        queries["vector"].combine_chunks(), width
    ), _to_matrix(vectors, width)
    # Doubles are fastest and exact below 2^53. Use Python integers if a long could overflow.
    score_bound = np.prod(
        [np.linalg.norm(matrix, axis=1).max() for matrix in (query_matrix, data_matrix)]
    )
    exact_dtype = (
        np.float64
        if score_bound < 2**52
        else np.int64 if score_bound < 2**62 else object
    )
    query_matrix, data_matrix = query_matrix.astype(exact_dtype), data_matrix.T.astype(
        exact_dtype
    )
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()

    batch_size = max(_SCORES_PER_BATCH // len(data_ids), 1)
    for start in range(0, len(query_matrix), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        scores = query_matrix[start : start + batch_size] @ data_matrix
        scores = np.clip(scores, -_LONG.max, _LONG.max).astype(np.int64)
        scores[batch_ids[:, None] == data_ids] = _LONG.min
        for _ in range(min(k, len(data_ids))):
            best = np.arange(len(batch_ids)), scores.argmax(axis=1)
            yield np.stack([batch_ids, data_ids[best[1]], scores[best]])[
                :, scores[best] > _LONG.min
            ]
            scores[best] = _LONG.min
