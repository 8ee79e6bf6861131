"""Model entry points. Models are saved to scratch storage unless ``model_path`` is given."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.defaults import HOLDOUT_START
from nightledger.model import TERMINALS
from nightledger.models import anomalies, disputes, forecast, segments
from nightledger.sources.bank_data import BankData
from nightledger.storage.scratch import materialize, scratch_folder


def dispute_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train on data before ``start`` and score successful transactions from that date onwards.

    If the training data lacks either class, no model is saved and every row gets the
    Laplace-smoothed dispute rate (0.5 when there are no labels).
    """
    data = BankData(spark, data_dir)
    model_path = model_path or scratch_folder(spark, "model").path("disputes")
    lazy_features = disputes.dispute_features(
        data.transactions(), data.history(TERMINALS)
    )
    features = materialize(lazy_features, "features")
    holdout = features.filter(f"trans_date >= DATE '{start}'")
    n_disputed, n_undisputed = disputes.count_outcomes(features, start)
    if not (n_disputed and n_undisputed):
        base_rate = (n_disputed + 1) / (n_disputed + n_undisputed + 2)
        return holdout.select(*disputes.SCORED_COLUMNS, F.lit(base_rate).alias("score"))
    disputes.train_dispute_model(features, start, model_path)
    return disputes.score_disputes(holdout, model_path)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised anomaly scores for successful transactions, given card and hour."""
    return anomalies.anomaly_scores(BankData(spark, data_dir).transactions())


def card_behaviour_segments(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Cluster cards into five behaviour segments and return each card's features and segment."""
    transactions = BankData(spark, data_dir).transactions()
    profiles = materialize(segments.card_profiles(transactions), "profiles")
    if profiles.isEmpty():
        return profiles.drop("log_transactions").withColumn("segment", F.lit(0))
    model_path = model_path or scratch_folder(spark, "model").path("segments")
    segments.train_segments(profiles, model_path)
    return segments.assign_segments(profiles, model_path).drop("log_transactions")


def city_volume_forecast(
    spark: SparkSession, data_dir: str, *, start: date = HOLDOUT_START
) -> DataFrame:
    """Return daily forecast and actual success counts per city for the week from ``start``."""
    data = BankData(spark, data_dir)
    counts = forecast.daily_city_counts(data.transactions(), data.history(TERMINALS))
    return forecast.forecast_volume(materialize(counts, "city-days"), start)
