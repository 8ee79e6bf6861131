"""Link analysis of clients that share identifiers and cards that share terminals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.banking import is_success
from nightledger.operators.graph import (
    bipartite_page_rank,
    connected_components,
    nearest_sources,
)
from nightledger.operators.skew import skew_join


def get_client_identifiers(clients: DataFrame) -> DataFrame:
    """Return the passports and phones (``token``) of each client (``node``) across all versions."""
    return (
        clients.selectExpr(
            "client_id AS node",
            "stack(2, 'passport', passport_num, 'phone', phone) AS (kind, value)",
        )
        .filter("node IS NOT NULL AND value != ''")
        .selectExpr("node", "concat(kind, ':', value) AS token")
    )


def find_client_rings(clients: DataFrame) -> DataFrame:
    """Assign each client to a ring: a connected component over shared passports and phones.

    ``ring_id`` is the smallest client id in the component.
    """
    members = connected_components(get_client_identifiers(clients)).toDF(
        "client_id", "ring_id"
    )
    ring_sizes = members.groupBy("ring_id").agg(F.expr("count(*) + 1 AS ring_size"))
    linked_clients = skew_join(members, ring_sizes, "ring_id").unionByName(
        ring_sizes.withColumn("client_id", F.col("ring_id"))
    )
    all_clients = clients.select("client_id").filter("client_id IS NOT NULL").distinct()
    return all_clients.join(linked_clients, "client_id", "left").selectExpr(
        "client_id",
        "coalesce(ring_id, client_id) AS ring_id",
        "coalesce(ring_size, 1) AS ring_size",
    )


def compute_blacklist_distances(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute each reachable client's hop count to the nearest blacklisted passport holder."""
    passports = blacklist.select("passport_num").distinct()
    blacklisted_clients = skew_join(clients, passports, "passport_num", "left_semi")
    sources = blacklisted_clients.selectExpr("client_id AS node").dropna()
    distances = nearest_sources(get_client_identifiers(clients), sources)
    return distances.toDF("client_id", "hops", "nearest_listed")


def propagate_risk_scores(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score cards and terminals by PageRank on successful payments, seeded with disputed cards."""
    edges = (
        transactions.filter(is_success())
        .selectExpr("card_num AS card", "terminal")
        .dropna()
    )
    disputed_cards = transactions.filter("disputed").select("card_num")
    return bipartite_page_rank(edges, disputed_cards, iterations, damping)
