"""Card activity that gives investigators supporting evidence for the behavioural rules."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.lookback import (
    CARD_TIME_KEY,
    IS_ON_VIEW_DATE,
    PREDECESSORS,
    card_day_window,
    build_daily_card_views,
    evaluate_predecessors,
    last_attempts_per_second,
    with_patterns,
)
from nightledger.fraud.rules import MULTI_CITY_SECONDS, PROBING_SECONDS
from nightledger.fraud.velocity import EarlierAttempts
from nightledger.functions.banking import (
    ATTEMPT_ORDER,
    has_card_and_time,
    is_failure,
    is_success,
)
from nightledger.functions.clock import seconds_between
from nightledger.history.cities import get_successes_with_city
from nightledger.operators.ordered import (
    RunningAggregator,
    run_in_key_order,
    top_n_per_key,
)
from nightledger.operators.skew import skew_join


@dataclass(frozen=True)
class LatestAttempts:
    """Adds ``latest``, a struct of the four attempts before the current second, newest first."""

    lookback: int
    measures: ClassVar[tuple[str, ...]] = ("latest",)

    def prepare(self, views: DataFrame) -> DataFrame:
        """Return the input unchanged, as no extra columns are needed."""
        return views

    def summarise(self, views: DataFrame) -> DataFrame:
        """Keep the last four attempts per card and second."""
        return last_attempts_per_second(views)

    def scan(self, df: DataFrame) -> DataFrame:
        """Collect the preceding attempts into the ``latest`` struct."""
        return evaluate_predecessors(
            df, F.struct(*ATTEMPT_ORDER), F.struct(*PREDECESSORS), "latest"
        )


def find_city_changes(
    transactions: DataFrame, terminals: DataFrame, lookback: int = MULTI_CITY_SECONDS
) -> DataFrame:
    """For each distinct card, time and city, find the card's latest use in another city.

    Uses in the same second are included, and ties go to the city that sorts first. Keeping the
    first two cities per second is enough, since at least one differs from any given city.
    """
    card_locations = (
        get_successes_with_city(transactions.filter(has_card_and_time()), terminals)
        .selectExpr(*CARD_TIME_KEY, "terminal_city AS city")
        .distinct()
    )
    cities_per_second = (
        top_n_per_key(card_locations, CARD_TIME_KEY, ["city"], 2, "position")
        .groupBy(*CARD_TIME_KEY)
        .agg(
            F.expr("min(city) AS city_1"),
            F.expr("nullif(max(city), min(city)) AS city_2"),
        )
    )
    window = card_day_window("trans_date")
    # Non-null when the previous active second has a city other than the current one. Otherwise,
    # the last city change is forward-filled.
    prev_city = "IF(previous.city_1 != city_1, previous.city_1, previous.city_2)"
    change = F.expr(
        f"nvl2({prev_city}, struct(previous.trans_date, {prev_city} AS city), NULL)"
    )
    city_changes = (
        build_daily_card_views(cities_per_second, lookback)
        .withColumn(
            "previous", F.lag(F.struct("trans_date", "city_1", "city_2")).over(window)
        )
        .withColumn("hop", F.last(change, ignorenulls=True).over(window))
        .filter(IS_ON_VIEW_DATE)
        .withColumn(
            "previous_date", F.expr("IF(city_2 IS NULL, hop.trans_date, trans_date)")
        )
        .withColumn("gap_seconds", seconds_between("previous_date", "trans_date"))
        .filter(f"gap_seconds <= {lookback}")
    )
    other_city = "IF(city_2 IS NULL, hop.city, IF(city = city_1, city_2, city_1))"
    return skew_join(card_locations, city_changes, CARD_TIME_KEY).selectExpr(
        *CARD_TIME_KEY,
        "city",
        "previous_date",
        f"{other_city} AS previous_city",
        "gap_seconds",
    )


def get_recent_attempts(
    transactions: DataFrame, lookback: int = PROBING_SECONDS
) -> DataFrame:
    """Return the last three attempts before each success with at least three in its lookback.

    Successes are deduplicated by card and time. ``recency`` 1 is the latest attempt. ``prev_amt``
    is the amount the probing rule compares against: the previous attempt's amount, or the
    attempt's own amount plus one if that is null.
    """
    unpivot_sql = "stack(3, 1, p1, p2, 2, p2, p3, 3, p3, IF(attempts > 3, p4, NULL))"
    return (
        with_patterns(
            transactions, [EarlierAttempts(lookback), LatestAttempts(lookback)]
        )
        .filter(is_success())
        .filter("attempts >= 3")
        .select(*CARD_TIME_KEY, "attempts", "latest.*")
        .distinct()
        .selectExpr(
            *CARD_TIME_KEY, "attempts", f"{unpivot_sql} AS (recency, attempt, before)"
        )
        .selectExpr(
            *CARD_TIME_KEY,
            "recency",
            "attempts",
            "attempt.trans_id AS attempt_id",
            "attempt.trans_date AS attempt_date",
            "attempt.amt AS attempt_amt",
            "attempt.oper_result AS attempt_result",
            "CAST(coalesce(before.amt, attempt.amt + 1) AS decimal(19,2)) AS prev_amt",
        )
    )


def find_failure_streaks(transactions: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find each card's failure streaks, of any duration, and the success that ended each."""

    def aggregate_streaks(df: DataFrame, running_agg: RunningAggregator) -> DataFrame:
        attempts = df.groupBy("card_num", *ATTEMPT_ORDER).agg(
            F.expr("count(*) AS copies")
        )
        success = F.when(is_success(), F.struct(*ATTEMPT_ORDER))
        streaks = (
            running_agg(
                attempts, ATTEMPT_ORDER, descending=True, next_success=(F.min, success)
            )
            .filter(is_failure())
            .groupBy("card_num", "next_success")
            .agg(
                F.expr("min(trans_date) AS started"),
                F.expr("max(trans_date) AS ended"),
                F.expr("sum(copies) AS failures"),
                F.expr("max(amt) AS max_amt"),
            )
            .filter(f"failures >= {min_failures}")
            .withColumn("unended", F.isnull("next_success"))
        )
        numbered = running_agg(
            streaks, ["unended", "next_success"], earlier=(F.sum, F.lit(1))
        )
        return numbered.selectExpr(
            "card_num",
            "CAST(coalesce(earlier, 0) + 1 AS int) AS streak_no",
            "started",
            "ended",
            "failures",
            "max_amt",
            "next_success.trans_date AS success_date",
            "next_success.amt AS success_amt",
        )

    valid_attempts = transactions.filter(has_card_and_time()).select(
        "card_num", *ATTEMPT_ORDER
    )
    return run_in_key_order(valid_attempts, ["card_num"], aggregate_streaks)
