"""Tests for physical plan properties that affect scalability."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from nightledger.analytics import exposure, turnover
from nightledger.audit.facts import count_blind_spots
from nightledger.catalog import discover_queries
from nightledger.defaults import SOURCE_WATERMARK
from nightledger.fraud import evidence, report, rules
from nightledger.fraud.lookback import Traffic
from nightledger.fraud.ownership import OwnershipChain
from nightledger.history.cities import city_ranges, get_successes_with_city
from nightledger.model import CARDS, TERMINALS
from nightledger.models.anomalies import anomaly_scores
from nightledger.operators import graph
from nightledger.operators.ordered import run_in_key_order
from nightledger.operators.skew import MAX_WINDOW_ROWS, ROWS_PER_TASK, skew_join
from nightledger.sources.bank_data import BankData
from nightledger.sources.changes import changed_rows, present_keys
from tests.support import DAY, MIDNIGHT, ledger

READ_ONLY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[1] in ("fraud", "history", "audit", "analytics")
    and name != "workbook_length_audit"
}


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session that simulates large data with auto-broadcast off and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set(MAX_WINDOW_ROWS, "5000")
    return session


@pytest.fixture(scope="module")
def two_partitions(spark):
    """Return a session with too few shuffle partitions for its target of 5,000 rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(MAX_WINDOW_ROWS, "1000")
    session.conf.set(ROWS_PER_TASK, "5000")
    return session


def get_max_shuffle_partition_rows(df):
    """Return the highest mean rows per partition of any shuffle in an executed, non-AQE plan."""

    def get_subtree_max(node):
        row_counts = [
            get_subtree_max(node.children().apply(n))
            for n in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            row_counts.append(records_written / node.numPartitions())
        return max(row_counts, default=0)

    return get_subtree_max(df._jdf.queryExecution().executedPlan())


def get_physical_plan(df):
    """Return the physical plan as text. After ``df`` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def generate_skewed_transactions(spark, seconds):
    return spark.range(150_000, numPartitions=8).selectExpr(
        "string(id) AS trans_id",
        f"TIMESTAMP_NTZ '{MIDNIGHT}' + INTERVAL 1 SECOND * (id % {seconds}) AS trans_date",
        "IF(id % 3 = 0, 'c1', string(id)) AS card_num",
        "CAST(pmod(hash(id), 9999) AS decimal(18,2)) AS amt",
        "IF(id % 5 = 0, 'REJECT', 'SUCCESS') AS oper_result",
        "IF(id % 2 = 0, 'A', 'B') AS terminal",
        "'PURCHASE' AS oper_type",
        f"DATE '{DAY}' AS load_dt",
        "id % 100 = 0 AS disputed",
    )


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(
    at_scale, small_data, name
):
    plan = get_physical_plan(READ_ONLY_QUERIES[name](at_scale, small_data))
    assert not re.search("Cartesian|Broadcast|Python|InPandas|InArrow", plan)


def test_watermark_filter_and_key_projection_are_pushed_down(spark, small_data, capsys):
    cards = BankData(spark, small_data).source(CARDS)
    changed_rows(cards, CARDS, SOURCE_WATERMARK).explain("formatted")
    assert "PushedFilters: [Or(GreaterThan(update_dt," in capsys.readouterr().out
    assert "ReadSchema: struct<card_num:string>" in get_physical_plan(
        present_keys(cards, CARDS)
    )


def test_both_behavioural_rules_share_one_scan_shuffle_and_sort(at_scale, small_data):
    data = BankData(at_scale, small_data)
    plan = get_physical_plan(
        rules.compute_behaviour_flags(data.transactions(), data.history(TERMINALS))
    )
    assert plan.count("FileScan parquet [trans_id") == 1
    assert plan.count("Exchange hashpartitioning(card_num") == 1
    assert plan.count("Sort [card_num") == 1


def test_skewed_card_is_partially_aggregated_before_shuffle(at_scale):
    transactions = generate_skewed_transactions(at_scale, seconds=7)
    flags = rules.compute_behaviour_flags(transactions, ledger(at_scale, []).terminals)
    assert re.search(r"WindowGroupLimit .* 4, Partial", get_physical_plan(flags))
    assert "partial_min(least_city" in get_physical_plan(flags)
    assert flags.selectExpr("count(*)", "count_if(multi_city_hit)").first() == (
        120_000,
        40_000,
    )


def test_ownership_join_splits_skewed_partition(at_scale):
    tables = ledger(at_scale, [])
    ownership = OwnershipChain.of(tables.cards, tables.accounts, tables.clients)
    joined_df = ownership.owned_successes(
        generate_skewed_transactions(at_scale, seconds=86_399)
    )
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skewed_card_is_salted_below_aqe_skew_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(MAX_WINDOW_ROWS, "5000")
    tables = ledger(session, [])
    transactions = generate_skewed_transactions(session, seconds=86_399)
    ownership = OwnershipChain.of(
        tables.cards, tables.accounts, tables.clients, traffic=transactions
    )
    partition_counts = (
        ownership.owned_successes(transactions)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 40_000
    assert max(count for _, count in partition_counts) < 20_000


def test_skew_join_is_split_between_aggregations_on_join_key(at_scale):
    at_scale.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    transactions = generate_skewed_transactions(at_scale, seconds=86_399)
    joined_df = skew_join(
        transactions, transactions.groupBy("card_num").count(), "card_num"
    )
    totals = joined_df.groupBy("card_num").agg(
        F.max("trans_date"), F.max("amt"), F.max("count")
    )
    totals.collect()
    assert "skew=true" in get_physical_plan(totals)


def test_findings_scan_fact_table_three_times_for_skewed_card_day(at_scale):
    rows_scanned = at_scale.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    transactions = generate_skewed_transactions(at_scale, seconds=7)
    instrumented_df = transactions.mapInArrow(count_scanned_rows, transactions.schema)
    tables = replace(ledger(at_scale, []), transactions=instrumented_df)
    assert report.findings(tables, [DAY]).where("event_type = 3").count() == 40_000
    assert rows_scanned.value == 3 * 150_000


def test_skewed_terminal_is_salted_across_partitions(at_scale):
    session = at_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(MAX_WINDOW_ROWS, "5000")
    transactions = generate_skewed_transactions(session, 80_000)
    terminals = ledger(session, []).terminals
    cities = replace(
        city_ranges(terminals), busy=Traffic.of(transactions, 3600).terminals
    )
    joined_df = cities.look_up(transactions, "trans_date", "terminal", how="left")
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("least_city")).collect()
    )
    assert (
        sum(n for _, n in partition_counts) == 150_000
        and max(n for _, n in partition_counts) < 25_000
    )
    plan = get_physical_plan(rules.compute_behaviour_flags(transactions, terminals))
    assert len(re.findall(r"hashpartitioning\(terminal#\d+, _salt", plan)) == 2


@pytest.mark.parametrize(
    "job",
    [
        lambda df, tables: turnover.compute_account_turnover(df, tables.cards),
        lambda df, tables: turnover.compute_city_turnover(df, tables.terminals),
        lambda df, tables: get_successes_with_city(df, tables.terminals),
        lambda df, tables: count_blind_spots(df, tables.terminals),
        lambda df, _: exposure.find_common_purchase_points(df),
        lambda df, _: anomaly_scores(df),
    ],
)
def test_fact_table_joins_salt_skewed_keys(at_scale, job):
    plan = get_physical_plan(
        job(
            generate_skewed_transactions(at_scale, seconds=86_399), ledger(at_scale, [])
        )
    )
    assert re.search(r"hashpartitioning\((card_num|terminal)#\d+, _salt", plan)


def test_city_rollup_counts_cards_with_bounded_partition_size(two_partitions):
    transactions = generate_skewed_transactions(two_partitions, seconds=86_399)
    totals = turnover.compute_city_turnover(
        transactions, ledger(two_partitions, []).terminals
    )
    card_counts = {(row.detail_level, row.cards) for row in totals.collect()}
    assert card_counts == {(0, 100_001), (1, 50_001), (2, 50_001), (3, 50_001)}
    assert 0 < get_max_shuffle_partition_rows(totals) <= 5000


@pytest.mark.parametrize("cards", [1, 1000])
def test_finds_failure_streaks_with_bounded_partition_size(two_partitions, cards):
    transactions = two_partitions.range(60_000).selectExpr(
        "string(id) AS trans_id",
        f"TIMESTAMP_NTZ '{MIDNIGHT}' + INTERVAL 1 SECOND * id AS trans_date",
        f"string(id % {cards}) AS card_num",
        "CAST(1 AS decimal(18,2)) AS amt",
        f"IF(id div {cards} % 20 < 3, 'REJECT', 'SUCCESS') AS oper_result",
    )
    streaks = evidence.find_failure_streaks(transactions)
    actual = sorted(
        (int(row.card_num), row.streak_no, row.failures) for row in streaks.collect()
    )
    assert actual == [
        (card, n + 1, 3) for card in range(cards) for n in range(3000 // cards)
    ]
    assert 0 < get_max_shuffle_partition_rows(streaks) <= 5000


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_block_count_scales_with_skewed_key_size(two_partitions, size):
    def count_preceding_rows(df, preceding):
        return preceding(df, ["id"], earlier=(F.sum, F.lit(1)))

    numbered_df = run_in_key_order(
        two_partitions.range(size).selectExpr("id", "0 AS key"),
        ["key"],
        count_preceding_rows,
    )
    assert {row.id: row.earlier or 0 for row in numbered_df.collect()} == {
        n: n for n in range(size)
    }
    assert 0 < get_max_shuffle_partition_rows(numbered_df) <= 5000


def test_deep_graph_search_prunes_unusable_edges(spark, monkeypatch):
    chain_edges = spark.range(20).selectExpr(
        "id div 2 AS node", "(id + 1) div 2 AS token"
    )
    unreachable_edges = spark.range(100, 2100).selectExpr(
        "id AS node", "id div 2 AS token"
    )
    edge_counts = []

    def spy_skew_join(left, right, *args):
        if right.columns == ["token", "source"]:
            edge_counts.append(left.count())
        return skew_join(left, right, *args)

    monkeypatch.setattr(graph, "skew_join", spy_skew_join)
    result_df = graph.nearest_sources(
        chain_edges.union(unreachable_edges), spark.range(1).toDF("node")
    )
    assert sorted(result_df.collect()) == [(node, node, 0) for node in range(10)]
    assert max(edge_counts[2:]) < 18 and edge_counts[-1] < 4
