"""Unsupervised anomaly scoring for successful transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.banking import has_card_and_time, is_night, is_success
from nightledger.models.features import log_amount, shrunk_mean
from nightledger.operators.skew import spread_join

# Above this many transactions, a card's own history outweighs the bank-wide prior.
_PRIOR_ROWS = 8
_MIN_VARIANCE = 0.01
# Amounts far below a card's baseline are also anomalous, but matter less than those far above it.
_LOW_AMOUNT_WEIGHT = 0.25


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Score each complete, successful transaction by its negative log-likelihood.

    The score sums an amount term, based on the card's log-normal spending distribution, and an hour
    term, based on the bank-wide hourly distribution and the card's share of night transactions.
    """
    features = (
        transactions.filter(is_success() & has_card_and_time())
        .filter("amt IS NOT NULL")
        .withColumns(
            {"size": log_amount(), "hour": F.hour("trans_date"), "night": is_night()}
        )
    )
    aggregates = [
        F.expr("count(*) AS rows"),
        F.expr("sum(size) AS total"),
        F.expr("sum(size * size) AS squares"),
        F.expr("count_if(night) AS nights"),
    ]
    hourly = {
        row.hour: row for row in features.groupBy("hour").agg(*aggregates).collect()
    }
    count = max(sum(stats.rows for stats in hourly.values()), 1)
    mean = float(sum(stats.total for stats in hourly.values()) / count)
    mean_square = float(sum(stats.squares for stats in hourly.values()) / count)
    night_share = (sum(stats.nights for stats in hourly.values()) + 1) / (count + 2)
    hour_shares = [
        ((hourly[h].rows if h in hourly else 0) + 1) / (count + 24) for h in range(24)
    ]

    card_baselines = (
        features.groupBy("card_num")
        .agg(*aggregates)
        .select(
            "card_num",
            shrunk_mean("total", "rows", f"{mean}D", _PRIOR_ROWS).alias("usual"),
            shrunk_mean("squares", "rows", f"{mean_square}D", _PRIOR_ROWS).alias(
                "usual_square"
            ),
            shrunk_mean("nights", "rows", f"{night_share}D", _PRIOR_ROWS**2).alias(
                "own_nights"
            ),
        )
    )
    amount_score = F.expr(
        f"""IF(size < usual, {_LOW_AMOUNT_WEIGHT}D, 1) * pow(size - usual, 2)
            / (2 * greatest(usual_square - usual * usual, {_MIN_VARIANCE}D))"""
    )
    card_time_factor = F.expr(
        f"IF(night, own_nights / {night_share}D, (1 - own_nights) / {1 - night_share}D)"
    )
    hour_score = -F.log(F.get(F.lit(hour_shares), "hour") * card_time_factor)
    return (
        spread_join(features, card_baselines, "card_num", "trans_date")
        .withColumn("score", amount_score + hour_score)
        .select("trans_id", "card_num", "trans_date", "amt", "score")
    )
