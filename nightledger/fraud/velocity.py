"""Per-transaction card velocity features over the two lookback windows used by the rules."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.fraud.lookback import (
    CARD_DAY_KEY,
    range_sum,
    card_day_window,
    running_sum_until,
    with_patterns,
)
from nightledger.fraud.rules import DEFAULT_LOOKBACKS, Lookbacks
from nightledger.functions.banking import (
    MONEY_TOTAL_TYPE,
    has_card_and_time,
    is_failure,
    is_success,
)
from nightledger.functions.clock import day_of, seconds_between
from nightledger.operators.skew import skew_join


@dataclass(frozen=True)
class EarlierAttempts:
    """Rolling ``attempts``, ``failures`` and ``last_seen`` time, excluding the current second."""

    lookback: int
    measures: ClassVar[tuple[str, ...]] = ("attempts", "failures", "last_seen")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add per-row attempt and failure counts."""
        return df.withColumns(
            {"attempts": F.lit(1), "failures": is_failure().cast("int")}
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate attempt and failure counts per second."""
        by_second = self.prepare(df).groupBy(*CARD_DAY_KEY, "second", "trans_date")
        return by_second.agg(*_sum_columns("attempts", "failures"))

    def scan(self, df: DataFrame) -> DataFrame:
        """Compute rolling counts and ``last_seen`` up to the previous second."""
        preceding_window = card_day_window("second").rangeBetween(
            Window.unboundedPreceding, -1
        )
        totals = {
            name: range_sum(name, 1, self.lookback) for name in ("attempts", "failures")
        }
        return df.withColumns(
            {**totals, "last_seen": F.max("trans_date").over(preceding_window)}
        )


@dataclass(frozen=True)
class RecentSuccesses:
    """Rolling ``successes`` with their ``amount`` and ``terminals``, including the current second.

    Distinct terminals are counted with a running sum to avoid collecting a set. A visit adds one,
    and an expiry row subtracts one when the visit leaves the window or the terminal is used again.
    """

    lookback: int
    measures: ClassVar[tuple[str, ...]] = ("successes", "amount", "terminals")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add an expiry row for each terminal visit, sharing one shuffle with ``scan``."""
        return self._with_lapses(self._visits(df).repartition(*CARD_DAY_KEY))

    def summarise(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate the totals and the net change in distinct terminals per second."""
        group_keys = [*CARD_DAY_KEY, "second", "trans_date"]
        visits = (
            self._visits(df)
            .groupBy(*group_keys, "visited")
            .agg(*_sum_columns("successes", "amount"))
        )
        return (
            self._with_lapses(visits)
            .groupBy(*group_keys)
            .agg(*_sum_columns(*self.measures))
        )

    def scan(self, df: DataFrame) -> DataFrame:
        """Compute rolling totals through the current second, then drop the expiry rows."""
        totals = {
            "successes": range_sum("successes", 0, self.lookback),
            "amount": range_sum("amount", 0, self.lookback).cast(MONEY_TOTAL_TYPE),
            "terminals": running_sum_until("terminals", 0),
        }
        return df.withColumns(totals).filter("trans_date IS NOT NULL")

    def _visits(self, df: DataFrame) -> DataFrame:
        visit_columns = {
            "successes": F.lit(1),
            "amount": F.col("amt"),
            "visited": F.col("terminal"),
        }
        return df.withColumns(
            {name: F.when(is_success(), c) for name, c in visit_columns.items()}
        )

    def _with_lapses(self, visits: DataFrame) -> DataFrame:
        terminal_window = Window.partitionBy(*CARD_DAY_KEY, "visited").orderBy("second")
        expiry = F.least(
            F.lead("second").over(terminal_window), F.col("second") + self.lookback + 1
        )
        columns_to_null = ("trans_date", "successes", "amount")
        return (
            visits.withColumn("lapse", expiry)
            .withColumn(
                "terminals",
                F.expr("explode(IF(visited IS NULL, array(0), array(1, -1)))"),
            )
            .withColumn("second", F.expr("IF(terminals < 0, lapse, second)"))
            .withColumns(
                {
                    name: F.expr(f"IF(terminals < 0, NULL, {name})")
                    for name in columns_to_null
                }
            )
        )


def with_velocity(
    transactions: DataFrame, lookbacks: Lookbacks = DEFAULT_LOOKBACKS
) -> DataFrame:
    """Return velocity features and ``idle_seconds`` for transactions with a card and a timestamp.

    Idle time is not limited by the lookback: it falls back to one row per card and active day.
    """
    patterns = [
        RecentSuccesses(lookbacks.multi_city),
        EarlierAttempts(lookbacks.probing),
    ]
    features = with_patterns(transactions, patterns).withColumn(
        "view_dt", day_of("trans_date")
    )
    previous_latest = F.lag("latest").over(
        Window.partitionBy("card_num").orderBy("view_dt")
    )
    active_days = (
        transactions.filter(has_card_and_time())
        .groupBy("card_num", day_of("trans_date").alias("view_dt"))
        .agg(F.expr("max(trans_date) AS latest"))
        .select(*CARD_DAY_KEY, previous_latest.alias("seen_before_day"))
    )
    idle_seconds = seconds_between("coalesce(last_seen, seen_before_day)", "trans_date")
    return (
        skew_join(features, active_days, CARD_DAY_KEY)
        .withColumn("idle_seconds", idle_seconds)
        .drop("view_dt", "last_seen", "seen_before_day")
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in columns]
