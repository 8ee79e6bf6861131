"""Patterns for the two behavioural rules, used with ``lookback.with_patterns``.

Each reports the time span of its match, so one scan covers any lookback up to the configured one.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.lookback import (
    CARD_DAY_KEY,
    card_day_window,
    evaluate_predecessors,
    last_attempts_per_second,
)
from nightledger.functions.banking import is_failure, is_success
from nightledger.functions.clock import seconds_between
from nightledger.operators.ordered import earlier_rows
from nightledger.operators.timeline import Timeline


@dataclass(frozen=True)
class MultiCityPattern:
    """Adds ``city_span``, the shortest lookback with successful uses of the card in two cities.

    The current second is included. A transaction at an unknown terminal contributes no city but is
    still evaluated. ``cities`` is the result of ``history.cities.city_ranges``.
    """

    cities: Timeline
    lookback: int
    measures: ClassVar[tuple[str, ...]] = ("city_span",)

    def prepare(self, views: DataFrame) -> DataFrame:
        """Add the min and max terminal city to each successful transaction."""
        with_cities = self.cities.look_up(
            views, "trans_date", key="terminal", how="left"
        )
        return with_cities.withColumns(
            {
                city_col: F.when(is_success(), F.col(city_col))
                for city_col in self.cities.attributes
            }
        )

    def summarise(self, views: DataFrame) -> DataFrame:
        """Aggregate to the min and max city per card and second."""
        agg_exprs = (
            "min(least_city) AS least_city",
            "max(greatest_city) AS greatest_city",
        )
        return (
            self.prepare(views)
            .groupBy(*CARD_DAY_KEY, "trans_date")
            .agg(*map(F.expr, agg_exprs))
        )

    def scan(self, df: DataFrame) -> DataFrame:
        """Detect city changes and compute the seconds since the last use in another city."""
        window = card_day_window("trans_date")
        location_sql = "IF(least_city IS NULL, NULL, struct(trans_date, least_city, greatest_city))"
        prev_location = F.last(F.expr(location_sql), ignorenulls=True).over(
            earlier_rows(window)
        )
        other_city_time = F.expr(
            """CASE WHEN least_city != greatest_city THEN trans_date
                    WHEN least_city != previous.least_city OR least_city != previous.greatest_city
                    THEN previous.trans_date END"""
        )
        return (
            df.withColumn("previous", prev_location)
            .withColumn("last_elsewhere", F.max(other_city_time).over(window))
            .withColumn("city_span", seconds_between("last_elsewhere", "trans_date"))
        )


@dataclass(frozen=True)
class AmountProbingPattern:
    """Sets ``probe`` if the last three attempts before this second failed with decreasing amounts.

    The struct holds their minimum amount (``least_amt``) and the age of the earliest (``span``).
    ``spoiler_span`` is the age of a fourth attempt that breaks the decreasing sequence, if any; a
    lookback that includes it does not match. Null amounts do not break the sequence.
    """

    lookback: int
    measures: ClassVar[tuple[str, ...]] = ("probe",)

    def prepare(self, views: DataFrame) -> DataFrame:
        """Return the input unchanged, as no extra columns are needed."""
        return views

    def summarise(self, views: DataFrame) -> DataFrame:
        """Keep the last four attempts per card and second."""
        return last_attempts_per_second(views)

    def scan(self, df: DataFrame) -> DataFrame:
        """Check the preceding attempts for consecutive failures with decreasing amounts."""
        is_probing = F.expr(
            """p1.failed AND p2.failed AND p3.failed
               AND coalesce(p3.amt > p2.amt, true) AND coalesce(p2.amt > p1.amt, true)"""
        )
        sequence_break_time = "IF(p4.amt <= p3.amt, p4.trans_date, NULL)"
        probe = F.struct(
            F.expr("least(p1.amt, p2.amt, p3.amt) AS least_amt"),
            seconds_between("p3.trans_date", "trans_date").alias("span"),
            seconds_between(sequence_break_time, "trans_date").alias("spoiler_span"),
        )
        attempt = F.struct("trans_date", "amt", is_failure().alias("failed"))
        return evaluate_predecessors(df, attempt, F.when(is_probing, probe), "probe")
