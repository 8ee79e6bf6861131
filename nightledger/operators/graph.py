"""Graph algorithms implemented as iterative joins. Writes to shared scratch space truncate lineage.

Nodes that share a token are connected through that token rather than pairwise, so the number of
edges is linear, not quadratic, in the number of nodes per token.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.rows import union_all
from nightledger.operators.skew import skew_join
from nightledger.storage.scratch import materialize, scratch_folder

_STEPS_PER_CHECKPOINT = 10
_FIRST_PRUNING_STEP = 2


def connected_components(node_tokens: DataFrame) -> DataFrame:
    """Label each node in the (``node``, ``token``) pairs with its connected ``component``.

    A component is identified by its minimum node, which is omitted from the result. Uses the
    alternating large-star/small-star algorithm (Kiveris et al., 2014), whose iteration count is
    logarithmic in path length.
    """
    min_nodes = node_tokens.groupBy("token").agg(F.expr("min(node) AS parent"))
    edges = (
        skew_join(node_tokens, min_nodes, "token")
        .filter("node != parent")
        .select("node", "parent")
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))


def nearest_sources(node_tokens: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``node``.

    Runs a multi-source breadth-first search, breaking ties by the minimum source. A neighbour of
    the frontier can only be in the last two levels or the next one, so the cost of an iteration
    does not grow with the number of visited nodes.

    After a few hops, components with no frontier node are pruned. At that point, and whenever the
    hop count doubles, the edges of nodes in earlier levels are pruned as well.
    """
    spark = node_tokens.sparkSession
    token_usage = node_tokens.groupBy("token").agg(
        F.expr("min(node) != max(node) AS shared")
    )
    shared_edges = skew_join(
        node_tokens, token_usage.filter("shared"), "token", "left_semi"
    )
    edges = materialize(shared_edges.distinct(), "links")
    levels_dir = scratch_folder(spark, "levels")
    frontier = sources.distinct().selectExpr("node", "0 AS hops", "node AS source")
    read_levels = (
        spark.read.schema(frontier.schema).option("recursiveFileLookup", True).parquet
    )

    recent_levels: list[DataFrame] = []
    for hops in count():
        frontier.write.parquet(levels_dir.path(str(hops)))
        frontier = read_levels(levels_dir.path(str(hops)))
        if frontier.isEmpty():
            break
        if hops == _FIRST_PRUNING_STEP:
            edges = _filter_reachable_edges(edges, frontier)
        if hops >= _FIRST_PRUNING_STEP and hops.bit_count() == 1:
            visited = read_levels(levels_dir.location).filter(f"hops < {hops}")
            edges = materialize(skew_join(edges, visited, "node", "left_anti"), "links")
        recent_levels = [*recent_levels[-1:], frontier]
        tokens = (
            edges.join(frontier, "node")
            .groupBy("token")
            .agg(F.expr("min(source) AS source"))
        )
        neighbours = skew_join(edges, tokens, "token").withColumn(
            "hops", F.lit(hops + 1)
        )
        frontier = (
            union_all([neighbours, *recent_levels])
            .groupBy("node")
            .agg(F.expr("min(hops) AS hops"), F.expr("min(source) AS source"))
            .filter(f"hops > {hops}")
        )
    return read_levels(levels_dir.location)


def bipartite_page_rank(
    edges: DataFrame, sources: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute personalised PageRank with exactly ``iterations`` synchronous updates.

    The two columns of ``edges`` are the two sides of the graph, and their names become the
    ``node_type`` values in the result. ``sources`` contains nodes from the first side, which share
    the restart probability equally.

    Each side's scores depend only on the other side's previous scores. Each step therefore
    propagates two consecutive iterations in a single direction, which halves the rows shuffled.
    """
    nodes, links = _index_graph(materialize(edges.distinct(), "edges"), sources)
    seeds = nodes.filter("is_source").select("node")
    initial_score = 1 / max(seeds.count(), 1)
    restart_score = F.lit((1 - damping) * initial_score)
    restarts = seeds.withColumns({"score": restart_score, "next_score": restart_score})
    forward_edges = links.selectExpr(
        "first AS node", "second AS target", "first_degree AS degree"
    )
    reverse_edges = links.selectExpr(
        "second AS node", "first AS target", "second_degree AS degree"
    )

    scores = restarts.withColumn("score", F.lit(initial_score))
    final_scores = []
    for step in range(1, iterations + 1):
        if step == iterations or step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        if step == iterations:
            final_scores.append(scores.selectExpr("node", "next_score AS score"))
        contribs = skew_join(
            forward_edges if step % 2 else reverse_edges, scores, "node"
        ).selectExpr(
            "target AS node",
            f"{damping}D * score / degree AS score",
            f"{damping}D * next_score / degree AS next_score",
        )
        all_contribs = contribs if step % 2 else contribs.unionByName(restarts)
        scores = all_contribs.groupBy("node").agg(
            F.expr("sum(score) AS score"), F.expr("sum(next_score) AS next_score")
        )
    scored_nodes = nodes.join(union_all([*final_scores, scores]), "node", "left")
    return scored_nodes.selectExpr(
        "node_type", "node_id", "coalesce(score, 0D) AS score"
    )


def _filter_reachable_edges(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Keep the edges of components that contain at least one of ``start_nodes``."""
    components = connected_components(edges)

    def with_component(df: DataFrame) -> DataFrame:
        joined = skew_join(df, components, "node", "left")
        return joined.withColumn("component", F.coalesce("component", "node"))

    reachable = with_component(start_nodes).select("component").distinct()
    return skew_join(with_component(edges), reachable, "component", "left_semi").drop(
        "component"
    )


def _index_graph(edges: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges with numeric indices, which join faster than the original IDs."""
    first_type, second_type = edges.columns
    endpoints = edges.unpivot([], [first_type, second_type], "node_type", "node_id")
    source_flags = sources.toDF("node_id").selectExpr(
        "*", f"'{first_type}' AS node_type", "1 AS mark"
    )
    nodes = materialize(
        union_all([endpoints, source_flags])
        .groupBy("node_type", "node_id")
        .agg(
            F.expr("count_if(mark IS NULL) AS degree"),
            F.expr("count(mark) > 0 AS is_source"),
        )
        .filter("degree > 0")
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    links = edges.toDF("first_id", "second_id")
    for side, node_type in (("first", first_type), ("second", second_type)):
        node_index = nodes.filter(F.col("node_type") == node_type).selectExpr(
            f"node_id AS {side}_id", f"node AS {side}", f"degree AS {side}_degree"
        )
        links = skew_join(links, node_index, f"{side}_id").drop(f"{side}_id")
    return nodes, materialize(links, "links")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(parent) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, "parent", "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = skew_join(edges, _min_parents(edges), "node")
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    return (
        edges.selectExpr("stack(2, node, true, parent, false) AS (node, is_child)")
        .groupBy("node")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
