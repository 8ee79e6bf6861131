"""Test the ML models on holdout data and on empty or unlabelled input."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightledger.catalog import discover_queries
from nightledger.defaults import HOLDOUT_START
from nightledger.model import TERMINALS
from nightledger.models import anomalies, disputes, queries, segments
from nightledger.plain_sql import load_plain_sql, plain_sql_names
from nightledger.sources.bank_data import BankData
from tests.messy_bank import write_tables
from tests.support import to_multiset, payment, run_sql

SCORED_TRANSACTIONS_SQL = f"""SELECT trans_id, card_num, trans_date, amt, disputed FROM card_transactions
    WHERE oper_result = 'SUCCESS' AND trans_date >= DATE '{HOLDOUT_START}'"""
CARD_PROFILES_SQL = """SELECT card_num, count(*), avg(ln(amt)),
        avg((oper_result IS DISTINCT FROM 'SUCCESS')::INTEGER), avg((hour(trans_date) < 6)::INTEGER)
    FROM card_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt > 0
    GROUP BY card_num"""


def compute_roc_auc(rows):
    positive_scores, negative_scores = (
        np.array([row.score for row in rows if row.disputed is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def compute_inertia(points, labels):
    return sum(
        points[labels == k].var(0).sum() * (labels == k).sum() for k in set(labels)
    )


def run_k_means_to_convergence(points, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < 5:
        sq_distances = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
        )
    for _ in range(300):
        labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([points[labels == k].mean(0) for k in np.unique(labels)])
    return labels


def test_classifier_meets_auc_and_calibration_thresholds_on_holdout(spark, medium_data):
    scored = queries.dispute_classifier(spark, medium_data).collect()
    assert to_multiset(row[:5] for row in scored) == to_multiset(
        run_sql(medium_data, SCORED_TRANSACTIONS_SQL)
    )
    labelled = [row for row in scored if row.disputed is not None]
    assert compute_roc_auc(labelled) >= 0.75
    assert (
        0.5
        <= sum(row.score for row in labelled) / sum(row.disputed for row in labelled)
        <= 2
    )


def test_classifier_has_no_leakage_from_future_rows_or_holdout_labels(
    spark, messy_data, tmp_path
):
    data = BankData(spark, messy_data)
    cutoff_filter = "trans_date <= '2024-03-22 00:30:00'"
    flipped_label = F.expr(
        f"IF(trans_date >= DATE '{HOLDOUT_START}', NOT disputed, disputed)"
    )
    altered_df = (
        data.transactions().filter(cutoff_filter).withColumn("disputed", flipped_label)
    )
    features_df = disputes.dispute_features(altered_df, data.history(TERMINALS))
    disputes.train_dispute_model(features_df, HOLDOUT_START, str(tmp_path / "model"))
    rescored_df = disputes.score_disputes(features_df, str(tmp_path / "model"))

    scored_df = queries.dispute_classifier(spark, messy_data)
    assert to_multiset(scored_df.drop("score")) == to_multiset(
        run_sql(messy_data, SCORED_TRANSACTIONS_SQL)
    )
    assert all(0 <= row.score <= 1 for row in scored_df.collect())
    comparison_filter = f"{cutoff_filter} AND trans_date >= '{HOLDOUT_START}'"
    before = sorted(row.score for row in scored_df.filter(comparison_filter).collect())
    after = sorted(row.score for row in rescored_df.filter(comparison_filter).collect())
    assert before and after == pytest.approx(before)


def test_anomalous_transactions_have_higher_dispute_rate(spark, medium_data):
    labels_sql = """SELECT trans_id, card_num, trans_date, amt, disputed IS TRUE FROM card_transactions
        WHERE oper_result = 'SUCCESS' AND COLUMNS(['card_num', 'trans_date', 'amt']) IS NOT NULL"""
    rows = run_sql(medium_data, labels_sql)
    scored = queries.transaction_anomaly_scores(spark, medium_data).collect()
    assert to_multiset(row[:4] for row in scored) == to_multiset(
        row[:4] for row in rows
    )
    score_by_transaction = {row[:4]: row.score for row in scored}
    scores, disputed = np.array(
        [(score_by_transaction[row[:4]], row[4]) for row in rows]
    ).T
    assert disputed[scores >= np.quantile(scores, 0.95)].mean() >= 3 * disputed.mean()


def test_anomaly_scores_are_finite_and_ignore_labels_and_row_order(spark, messy_data):
    transactions_df = BankData(spark, messy_data).transactions()
    scores = anomalies.anomaly_scores(transactions_df).collect()
    assert np.isfinite([row.score for row in scores]).all()
    unlabelled_df = transactions_df.drop("disputed", "load_dt").repartition(5)
    assert Counter(anomalies.anomaly_scores(unlabelled_df).collect()) == Counter(scores)


@pytest.mark.parametrize("data", ["medium_data", "small_data", "messy_data"])
def test_segment_inertia_is_close_to_reference_k_means(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    model_path = str(tmp_path / "model")
    cards = queries.card_behaviour_segments(
        spark, data_dir, model_path=model_path
    ).collect()
    assert to_multiset(card[:5] for card in cards) == to_multiset(
        run_sql(data_dir, CARD_PROFILES_SQL)
    )

    points = np.array([(np.log(card.transactions), *card[2:5]) for card in cards])
    points = (points - points.mean(0)) / points.std(0)
    labels = np.array([card.segment for card in cards])
    best_inertia = min(
        compute_inertia(points, run_k_means_to_convergence(points, seed))
        for seed in range(10)
    )
    assert set(labels) == set(range(5))
    assert compute_inertia(points, labels) <= 1.15 * best_inertia

    single_card_df = (
        BankData(spark, data_dir)
        .transactions()
        .filter(F.col("card_num") == cards[0].card_num)
    )
    assigned_df = segments.assign_segments(
        segments.card_profiles(single_card_df), model_path
    )
    assert assigned_df.first().segment == cards[0].segment


def test_forecast_outperforms_city_daily_mean_baseline(spark, medium_data):
    visits_sql = f"SELECT terminal_city, trans_date::DATE FROM ({load_plain_sql('located_successes')})"
    counts = Counter(run_sql(medium_data, visits_sql))
    train_counts = Counter(
        c for c, day in counts.elements() if date(2024, 3, 1) <= day < HOLDOUT_START
    )
    week = [HOLDOUT_START + timedelta(n) for n in range(7)]
    rows = queries.city_volume_forecast(spark, medium_data).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (c, d, counts[c, d]) for c in train_counts for d in week
    )
    assert all(row.forecast >= 0 for row in rows)
    baseline_error = sum(
        abs(row.actual - train_counts[row.terminal_city] / 21) for row in rows
    )
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 0.85 * baseline_error


@pytest.mark.parametrize("name", sorted(set(discover_queries()) - plain_sql_names()))
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert discover_queries()[name](spark, write_tables(tmp_path, {})).collect() == []


def test_one_unlabelled_transaction_can_be_scored_and_segmented(spark, tmp_path):
    data = write_tables(tmp_path, {"card_transactions": [payment(15 * 86_400)]})
    assert 0 < queries.dispute_classifier(spark, data).first().score < 1
    assert np.isfinite(queries.transaction_anomaly_scores(spark, data).first().score)
    assert queries.card_behaviour_segments(spark, data).first().segment == 0
