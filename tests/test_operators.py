"""Test the generic operators against brute-force results, with and without hot keys."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from nightledger.functions.versions import OPEN_END
from nightledger.operators import graph
from nightledger.operators.ordered import run_in_key_order
from nightledger.operators.rows import create_small_df
from nightledger.operators.similarity import find_similar_pairs
from nightledger.operators.skew import HotKeys
from nightledger.operators.timeline import Timeline
from tests.support import to_multiset

HISTORY_SCHEMA = (
    "id string, value int, effective_from timestamp_ntz, effective_to timestamp_ntz"
)


def make_timestamp_near_epoch(seconds):
    """Return a timestamp offset from the Unix epoch, where epoch arithmetic changes sign."""
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def generate_random_versions(seed):
    rng = random.Random(seed)
    versions = [
        ("lone", 1, make_timestamp_near_epoch(0), make_timestamp_near_epoch(0)),
        ("busy", 9, datetime(1900, 1, 1), OPEN_END),
    ]
    for _ in range(150):
        start = rng.randrange(-200, 200)
        duration = rng.choice([-3, 0, 1, 2, 5, 9, 70])
        key = rng.choice(["busy", "busy", "busy", "other", None])
        versions.append(
            (
                key,
                rng.randrange(3),
                make_timestamp_near_epoch(start),
                make_timestamp_near_epoch(start + duration),
            )
        )
    return versions


def get_versions_as_of(versions, key, as_of):
    return [
        v for v in versions if key is not None and v[0] == key and v[2] <= as_of <= v[3]
    ]


@pytest.fixture
def timeline(either_spark):
    return Timeline.of(
        create_small_df(either_spark, generate_random_versions(1), HISTORY_SCHEMA), "id"
    )


@pytest.fixture
def events(either_spark):
    keys = ("busy", "other", "lone", "absent", None)
    rows = [
        (key, make_timestamp_near_epoch(second))
        for key in keys
        for second in range(-210, 290)
    ]
    return create_small_df(either_spark, rows, "id string, at timestamp_ntz")


def test_look_up_finds_every_valid_version(timeline, events):
    versions = generate_random_versions(1)
    expected = [
        (*event, value)
        for event in events.collect()
        for value in [v[1] for v in get_versions_as_of(versions, *event)] or [None]
    ]
    assert to_multiset(timeline.look_up(events, "at", how="left")) == to_multiset(
        expected
    )


def test_without_overlaps_keeps_version_with_latest_start(timeline, events):
    versions = generate_random_versions(1)
    expected = [
        (*event, max((v[2], v[1]) for v in valid_versions)[1])
        for event in events.collect()
        if (valid_versions := get_versions_as_of(versions, *event))
    ]
    assert to_multiset(
        timeline.without_overlaps().look_up(events, "at")
    ) == to_multiset(expected)


def test_stays_deduplicates_overlapping_versions_with_same_value(timeline, events):
    versions = generate_random_versions(1)
    expected = {
        (*e, v[1]) for e in events.collect() for v in get_versions_as_of(versions, *e)
    }
    assert to_multiset(
        timeline.stays().look_up(events, "at").drop("versions")
    ) == to_multiset(expected)


def test_intersect_returns_each_overlap_once(either_spark, timeline):
    periods = [
        period for period in generate_random_versions(2) if period[2] <= period[3]
    ]
    expected = [
        (key, max(start, v[2]), min(end, v[3]), v[1])
        for key, _, start, end in periods
        for v in generate_random_versions(1)
        if key is not None and v[0] == key and max(start, v[2]) <= min(end, v[3])
    ]
    overlaps_df = timeline.intersect(
        create_small_df(either_spark, periods, HISTORY_SCHEMA).drop("value")
    )
    assert to_multiset(overlaps_df) == to_multiset(expected)


def test_running_totals_carry_across_blocks(either_spark):
    rows = [(n % 2, n, None if n % 7 == 0 else n % 13) for n in range(400)]

    def add_running_aggregates(df, aggregate_preceding):
        return aggregate_preceding(
            df, ["position"], total=(F.sum, "value"), peak=(F.max, "value")
        )

    input_df = create_small_df(either_spark, rows, "id int, position int, value int")
    result_df = run_in_key_order(input_df, ["id"], add_running_aggregates)
    assert result_df.count() == len(rows)
    for row in result_df.collect():
        prior_values = [
            v
            for key, n, v in rows
            if key == row.id and n < row.position and v is not None
        ]
        assert (row.total, row.peak) == (
            (sum(prior_values), max(prior_values)) if prior_values else (None, None)
        )


def test_detects_any_number_of_hot_keys(spark):
    df = spark.range(7000).selectExpr("id % 3000 AS id")
    assert HotKeys.find(df, ["id"], limit=1).among(df).count() == 7000
    assert HotKeys.find(df, ["id"], limit=2).among(df).count() == 3000
    assert not HotKeys.find(df, ["id"], limit=3)


def test_hot_key_detection_is_accurate_near_large_threshold(spark):
    df = spark.range(400_000).selectExpr(
        "IF(id < 115000, -1, IF(id < 200000, -2, NULL))"
    )
    hot_keys = HotKeys.find(df.toDF("id"), ["id"], limit=100_000)
    assert dict(hot_keys.found.collect()) == {-1: pytest.approx(115_000, rel=0.1)}


def build_chain_edges(nodes):
    return [(node, f"{a}-{b}") for a, b in pairwise(nodes) for node in (a, b)]


def test_connected_components_handles_long_chains_and_high_degree_token(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1200), 200)
    groups = [list(range(150)), shuffled_nodes, list(range(5000, 8000))]
    edges = [
        *build_chain_edges(groups[0]),
        *build_chain_edges(shuffled_nodes),
        (9, "0-1"),
        (9999, "alone"),
    ]
    edges += [(node, "crowded") for node in groups[2]]
    components_df = graph.connected_components(
        create_small_df(spark, edges, "node int, token string")
    )
    assert to_multiset(components_df) == to_multiset(
        (n, min(g)) for g in groups for n in sorted(g)[1:]
    )


def test_nearest_sources_breaks_ties_by_smallest_source_id(either_spark):
    edges = [
        *build_chain_edges([9, 1, 2, 3, 7, 4, 5, 6]),
        *build_chain_edges([20, 21]),
    ] * 2
    reachable_df = graph.nearest_sources(
        create_small_df(either_spark, edges, "node int, token string"),
        create_small_df(either_spark, [(9,), (7,), (7,), (30,)], "node int"),
    )
    expected = [(9, 0, 9), (1, 1, 9), (2, 2, 7), (3, 1, 7), (7, 0, 7)]
    expected += [(4, 1, 7), (5, 2, 7), (6, 3, 7), (30, 0, 30)]
    assert to_multiset(reachable_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("iterations", "sources"), [(0, "a"), (1, "a"), (3, "abz"), (2, "z")]
)
def test_page_rank_matches_power_iteration(spark, iterations, sources):
    edges = [
        ("a", "a"),
        ("a", "x"),
        ("b", "x"),
        ("c", "x"),
        ("c", "y"),
        ("d", "w"),
        ("d", "w"),
    ]
    adjacency = defaultdict(set)
    for left, right in edges:
        adjacency["l", left].add(("r", right))
        adjacency["r", right].add(("l", left))
    seeds = {("l", node) for node in sources} & set(adjacency)
    scores = seed_scores = {
        node: 1 / len(seeds) if node in seeds else 0.0 for node in adjacency
    }
    for _ in range(iterations):
        scores = {
            node: 0.2 * seed_scores[node]
            + 0.8 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    ranks_df = graph.bipartite_page_rank(
        create_small_df(spark, edges, "l string, r string"),
        create_small_df(spark, sources, "l string"),
        iterations,
        damping=0.8,
    )
    assert {
        (node_type, node): score for node_type, node, score in ranks_df.collect()
    } == pytest.approx(scores)


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_find_similar_pairs_returns_all_pairs_within_edit_distance(
    either_spark, max_edits
):
    rng = random.Random(max_edits)
    words = ("".join(rng.choices("aё𝒳", k=rng.randrange(11))) for _ in range(350))
    texts = sorted({(rng.choice([1, 1, 2]), word) for word in words})
    expected = [
        (a[0], a[1], b[1], distance)
        for a, b in combinations(texts, 2)
        if a[0] == b[0] and (distance := edit_distance(a[1], b[1])) <= max_edits
    ]
    pairs_df = find_similar_pairs(
        create_small_df(either_spark, texts, "block int, text string"), max_edits
    )
    assert to_multiset(pairs_df) == to_multiset(expected)
