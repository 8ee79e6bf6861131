"""Card behaviour segmentation using k-means on four standardised features."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.functions.banking import has_card_and_time, is_failure, is_night

PROFILE_FEATURES = ("log_transactions", "mean_log_amt", "failure_share", "night_share")


def card_profiles(transactions: DataFrame) -> DataFrame:
    """Build one feature row per card from transactions with a timestamp and a positive amount."""
    return (
        transactions.filter(has_card_and_time())
        .filter("amt > 0")
        .groupBy("card_num")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("avg(ln(amt)) AS mean_log_amt"),
            F.avg(is_failure().cast("int")).alias("failure_share"),
            F.avg(is_night().cast("int")).alias("night_share"),
        )
        .withColumn("log_transactions", F.log("transactions"))
    )


def train_segments(
    profiles: DataFrame, model_path: str, n_segments: int = 5, n_restarts: int = 6
) -> None:
    """Fit the scaler and k-means model, and save the pipeline to a new path.

    K-means can converge to a poor local optimum, so the lowest-cost of several seeded runs is kept.
    """
    assembler = VectorAssembler(inputCols=list(PROFILE_FEATURES), outputCol="traits")
    assembled = assembler.transform(profiles)
    scaler = StandardScaler(withMean=True, inputCol="traits", outputCol="features").fit(
        assembled
    )
    scaled = scaler.transform(assembled).select("features").persist()
    try:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        k_means = partial(KMeans, k=n_segments, maxIter=40, tol=0.01, solver="row")
        runs = (
            k_means(seed=seed, predictionCol="segment") for seed in range(n_restarts)
        )
        models = run_in_parallel(
            profiles.sparkSession, [partial(run.fit, scaled) for run in runs]
        )
    finally:
        scaled.unpersist()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    PipelineModel([assembler, scaler, best_model]).save(model_path)


def assign_segments(profiles: DataFrame, model_path: str) -> DataFrame:
    """Assign each card profile, including unseen cards, to a saved model's nearest segment."""
    predictions = PipelineModel.load(model_path).transform(profiles)
    return predictions.select(*profiles.columns, "segment")
