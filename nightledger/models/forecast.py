"""Daily volume forecasts per city, modelled as a base level times weekly seasonality."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.clock import day_array, day_of
from nightledger.history.cities import get_successes_with_city

# Above this many transactions for a weekday, a city's seasonality outweighs the bank-wide prior.
_PRIOR_TRANSACTIONS = 500


def daily_city_counts(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Count successful transactions (``actual``) per city and day, omitting days with none."""
    return (
        get_successes_with_city(transactions, terminals)
        .groupBy("terminal_city", day_of("trans_date").alias("trans_dt"))
        .agg(F.expr("count(*) AS actual"))
    )


def forecast_volume(
    counts: DataFrame, start: date, horizon: int = 7, lookback: int = 21
) -> DataFrame:
    """Forecast ``horizon`` days from ``start`` using the preceding ``lookback`` days.

    The result includes actual counts for comparison. Seasonality is shrunk towards the bank-wide
    pattern because a few weeks of data are too noisy for low-volume cities.
    """
    past_dates = [start - timedelta(days=lag) for lag in range(1, lookback + 1)]
    forecast_dates = [start + timedelta(days=lead) for lead in range(horizon)]
    occurrences = Counter(day.weekday() for day in past_dates)
    history = counts.filter(
        f"trans_dt BETWEEN DATE '{min(past_dates)}' AND DATE '{max(past_dates)}'"
    )
    by_weekday = ", ".join(
        f"sum(IF(weekday(trans_dt) = {d}, actual, 0))" for d in range(7)
    )
    aggs = [
        F.expr(f"array({by_weekday}) AS totals"),
        F.expr(f"sum(actual) / {lookback} AS level"),
    ]

    totals, level = history.agg(*aggs).first()
    seasonality = [
        totals[d] / (occurrences[d] * level) if level and occurrences[d] else 1.0
        for d in range(7)
    ]

    weekday = F.weekday("trans_dt")
    smoothed = F.get("totals", weekday) + _PRIOR_TRANSACTIONS * F.get(
        F.lit(seasonality), weekday
    )
    baseline = F.col("level") * F.get(
        F.lit([occurrences[d] for d in range(7)]), weekday
    )
    forecast = F.col("level") * smoothed / (baseline + _PRIOR_TRANSACTIONS)
    return (
        history.groupBy("terminal_city")
        .agg(*aggs)
        .withColumn("trans_dt", F.explode(day_array(forecast_dates)))
        .join(counts, ["terminal_city", "trans_dt"], "left")
        .select("terminal_city", "trans_dt", "actual", forecast.alias("forecast"))
        .fillna({"actual": 0})
    )
