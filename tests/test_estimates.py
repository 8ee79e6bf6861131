"""Test sketch estimates and the findings sample against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pytest

from nightledger.analytics import queries, sketches
from nightledger.fraud.queries import findings_review_sample
from nightledger.fraud.report import sample_for_review
from nightledger.model import FINDING_SCHEMA
from nightledger.operators.rows import create_small_df
from nightledger.plain_sql import load_plain_sql
from tests.support import DAY, to_multiset, ledger, payment, run_sql, table


@pytest.fixture(params=["medium_data", "messy_data"])
def data(request):
    return request.getfixturevalue(request.param)


def generate_payments(spark, count, card, day="0"):
    return spark.range(count, numPartitions=7).selectExpr(
        f"string({card}) AS card_num",
        f"TIMESTAMP_NTZ '{DAY}' + INTERVAL 1 DAY * ({day}) AS trans_date",
        "'SUCCESS' AS oper_result",
        "'A' AS terminal",
    )


def test_active_card_estimates_are_close_to_exact_counts(spark, data):
    located_sql = load_plain_sql("located_successes")
    visits_sql = (
        f"SELECT terminal_city, trans_date::DATE, card_num FROM ({located_sql})"
    )
    cards = defaultdict(set)
    for city, day, card in run_sql(data, f"{visits_sql} WHERE card_num IS NOT NULL"):
        cards[city, day].add(card)
    estimates = queries.approx_active_cards(spark, data).collect()
    assert to_multiset(row[:2] for row in estimates) == to_multiset(list(cards))
    for city, day, daily_estimate, weekly_estimate in estimates:
        weekly_cards = set().union(
            *(cards.get((city, day - timedelta(n)), ()) for n in range(7))
        )
        assert daily_estimate == pytest.approx(len(cards[city, day]), rel=0.05, abs=2)
        assert weekly_estimate == pytest.approx(len(weekly_cards), rel=0.05, abs=2)


def test_sketches_stay_small_and_merge_over_any_date_range(spark):
    payments_df = generate_payments(
        spark, 300_000, card="id % 150000", day="id DIV 100000"
    )
    daily_sketches_df = sketches.active_card_sketches(
        payments_df, ledger(spark, []).terminals
    )
    assert max(len(row.sketch) for row in daily_sketches_df.collect()) < 9000
    for end_date, expected in ((DAY, 100_000), (date.max, 150_000)):
        estimate = (
            sketches.estimate_active_cards_between(daily_sketches_df, DAY, end_date)
            .first()
            .cards
        )
        assert estimate == pytest.approx(expected, rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    amounts_sql = """SELECT trans_date::DATE, oper_type, list(amt ORDER BY amt) FROM card_transactions
        WHERE oper_result = 'SUCCESS' AND COLUMNS(['trans_date', 'oper_type', 'amt']) IS NOT NULL
        GROUP BY ALL"""
    groups = {
        (day, oper_type): amounts
        for day, oper_type, amounts in run_sql(data, amounts_sql)
    }
    estimates = queries.approx_amount_quantiles(spark, data).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*g, len(a)) for g, a in groups.items()
    )
    for row in estimates:
        amounts, tolerance = groups[row[:2]], 0.001 * row.transactions + 1
        assert row.p50 <= row.p95 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.transactions
                <= max_rank + tolerance
            )


def test_quantiles_preserve_amounts_beyond_double_precision(spark):
    amounts = [
        "9999999999999999.99",
        "-1234567890123456.78",
        "9999999999999.99",
        "0.07",
    ]
    payments = [payment(86_400 * n, amount) for n, amount in enumerate(amounts)]
    medians_df = sketches.estimate_amount_quantiles(
        table(spark, "card_transactions", payments)
    ).select("p50")
    assert to_multiset(medians_df) == to_multiset(
        (Decimal(amount),) for amount in amounts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    card_expr = """CASE WHEN id % 200 = 0 THEN -1 WHEN id % 200 = 1 AND id < 318000 THEN -2
                   WHEN id % 4 = 2 THEN -3 WHEN id % 4 = 3 THEN NULL ELSE id END"""
    heavy_hitters = sketches.find_heavy_hitters(
        generate_payments(spark, 400_000, card_expr)
    ).collect()
    expected = {
        ("card", "-1"): 2000,
        ("card", "-3"): 100_000,
        ("terminal", "A"): 400_000,
    }
    assert {row[:2]: row.transactions for row in heavy_hitters} == pytest.approx(
        expected, abs=400
    )


def test_heavy_hitters_in_stored_transactions_are_within_error_bounds(spark, data):
    rows = run_sql(data, "SELECT card_num, terminal FROM card_transactions")
    counts = Counter(
        pair for row in rows for pair in zip(("card", "terminal"), row) if pair[1]
    )
    estimates = {
        row[:2]: row[2] for row in queries.approx_heavy_hitters(spark, data).collect()
    }
    assert {key for key, count in counts.items() if count >= 0.005 * len(rows)} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.004 * len(rows)
        assert estimate == pytest.approx(counts[key], abs=0.001 * len(rows))


def test_stratified_findings_sample_is_complete_unbiased_and_deterministic(spark, data):
    findings = run_sql(data, load_plain_sql("fraud_report_build"))
    strata = defaultdict(list)
    for finding in sorted(set(findings), key=str):
        strata[finding[4:]].append(finding)
    sample = findings_review_sample(spark, data).collect()

    assert len(set(sample)) == len(sample)
    assert Counter(row[4:6] for row in sample) == {
        s: min(len(f), 10) for s, f in strata.items()
    }
    deviations = []
    for row in sample:
        stratum = sorted(strata[row[4:6]], key=lambda finding: finding[0])
        position = stratum.index(row[:6])
        midpoint = len(stratum) // 2
        assert row.stratum_size == len(stratum)
        if len(stratum) > 10:
            deviations.append((position < midpoint) - midpoint / len(stratum))
    assert deviations and abs(sum(deviations)) <= 2 * math.sqrt(len(deviations))
    assert to_multiset(
        sample_for_review(create_small_df(spark, findings[::-1], FINDING_SCHEMA))
    ) == to_multiset(sample)
