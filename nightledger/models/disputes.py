"""Logistic regression for the probability that a successful transaction will be disputed."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.fraud.rules import compute_behaviour_flags
from nightledger.functions.banking import is_night, is_success
from nightledger.functions.clock import day_of
from nightledger.models.features import log_amount, shrunk_mean
from nightledger.operators.ordered import earlier_rows
from nightledger.operators.rows import union_all
from nightledger.operators.skew import skew_join

# Maps feature names to SQL expressions. Null feature values are replaced with zero.
FEATURES = {
    "size": "log_amt",
    "no_amount": "amt IS NULL",
    "above_habit": "log_amt - usual_log_amt",
    "card_activity": "log1p(earlier_rows)",
    "at_night": "night",
    "cash_out": "oper_type = 'CASHOUT'",
    "transfer": "oper_type = 'TRANSFER'",
    "multi_city": "multi_city_hit",
    # Down-weight high-volume cards: a widely shared card routinely appears in several cities.
    "telling_multi_city": "int(multi_city_hit) / (1 + coalesce(earlier_rows, 0) / 100)",
    "probing": "probing_hit",
}
SCORED_COLUMNS = ("trans_id", "card_num", "trans_date", "amt", "disputed")


def dispute_features(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Build one feature row per successful transaction with a timestamp.

    To avoid leakage, features use neither labels nor data from after the transaction.
    """
    dated = transactions.filter("trans_date IS NOT NULL").withColumns(
        {"trans_dt": day_of("trans_date"), "log_amt": log_amount()}
    )
    keys = ["card_num", "trans_dt"]
    prior_days = earlier_rows(Window.partitionBy("card_num").orderBy("trans_dt"))
    card_baselines = (
        dated.filter(is_success())
        .groupBy(*keys)
        .agg(
            F.expr("count(log_amt) AS earlier_rows"),
            F.expr("sum(log_amt) AS earlier_total"),
        )
        .withColumns(
            {c: F.sum(c).over(prior_days) for c in ("earlier_rows", "earlier_total")}
        )
    )
    with_card = skew_join(
        compute_behaviour_flags(dated, terminals), card_baselines, keys, "left"
    )
    successful = union_all(
        [with_card, dated.filter(is_success()).filter("card_num IS NULL")]
    )
    mean_log_amt = shrunk_mean(
        "earlier_total", "earlier_rows", prior="log_amt", prior_rows=1
    )
    feature_exprs = (
        f"coalesce(double({expr}), 0D) AS {name}" for name, expr in FEATURES.items()
    )
    enriched = successful.withColumns(
        {"usual_log_amt": mean_log_amt, "night": is_night()}
    )
    return enriched.selectExpr(*SCORED_COLUMNS, *feature_exprs)


def count_outcomes(features: DataFrame, cutoff: date) -> tuple[int, int]:
    """Count disputed and undisputed rows before ``cutoff``. Training requires both classes."""
    counts = _select_training_rows(features, cutoff).selectExpr(
        "count_if(disputed)", "count_if(NOT disputed)"
    )
    return tuple(counts.first())


def train_dispute_model(features: DataFrame, cutoff: date, model_path: str) -> None:
    """Train on labelled rows before ``cutoff`` and save the model to a new path."""
    training_df = _select_training_rows(features, cutoff)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", regParam=1e-4, maxIter=30, tol=1e-4),
        ]
    )
    pipeline.fit(training_df.selectExpr(*FEATURES, "double(disputed) AS label")).save(
        model_path
    )


def score_disputes(features: DataFrame, model_path: str) -> DataFrame:
    """Predict each row's dispute probability using a saved model."""
    predictions = PipelineModel.load(model_path).transform(features)
    return predictions.select(
        *SCORED_COLUMNS, vector_to_array("probability")[1].alias("score")
    )


def _select_training_rows(features: DataFrame, cutoff: date) -> DataFrame:
    return features.filter(f"trans_date < DATE '{cutoff}' AND disputed IS NOT NULL")
