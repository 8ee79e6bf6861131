"""Lookback windows over the card activity that precedes each transaction.

There are no pairwise self-joins. An ordered scan of each card-day partition visits every row a
constant number of times, and multiple patterns share one shuffle.

Skewed card-days that are too large for this are pre-aggregated, before any shuffle, into a
fixed-size summary per second. The same scan runs over the summaries, so the window size is bounded
by the number of seconds in a day, and the results are joined back to the original rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightledger.functions.banking import ATTEMPT_ORDER, has_card_and_time
from nightledger.operators.ordered import daily_views, top_n_per_key
from nightledger.operators.rows import union_all
from nightledger.operators.skew import HotKeys, skew_join, window_limit
from nightledger.storage.scratch import materialize

CARD_TIME_KEY = ["card_num", "trans_date"]
CARD_DAY_KEY = ["card_num", "view_dt"]
IS_ON_VIEW_DATE = "view_dt = CAST(trans_date AS date)"

# The preceding attempts, newest first. Three form a probing pattern; the fourth can rule it out.
PREDECESSORS = ("p1", "p2", "p3", "p4")


class LookbackPattern(Protocol):
    """A pattern evaluated over the ``lookback`` seconds before each transaction on a card."""

    lookback: int
    measures: ClassVar[tuple[str, ...]]

    def prepare(self, views: DataFrame) -> DataFrame:
        """Add the columns required by ``scan``."""

    def summarise(self, views: DataFrame) -> DataFrame:
        """Reduce each second to a bounded number of prepared rows with the same scan result."""

    def scan(self, df: DataFrame) -> DataFrame:
        """Add the ``measures`` columns, which are equal for rows with the same card and second."""


class Traffic(NamedTuple):
    """Hot keys by transaction volume for card-days, cards and terminals."""

    card_days: HotKeys
    cards: HotKeys
    terminals: HotKeys

    @classmethod
    def of(
        cls, transactions: DataFrame, lookback: int, view_filter: Column | None = None
    ) -> Traffic:
        """Detect all three sets of hot keys in a single scan of the key columns."""
        views = build_daily_card_views(transactions, lookback, view_filter)
        key_sets = [CARD_DAY_KEY, ["card_num"], ["terminal"]]
        return cls(
            *HotKeys.find_each(views, key_sets, window_limit(views.sparkSession))
        )


def with_patterns(
    transactions: DataFrame,
    patterns: Sequence[LookbackPattern],
    view_filter: Column | None = None,
    busy_days: HotKeys | None = None,
) -> DataFrame:
    """Return the transactions that have a card and timestamp, with each pattern's measures.

    ``view_filter`` selects the transactions visible on ``view_dt``, both for evaluation and as
    lookback context. ``busy_days`` holds the hot card-day keys, which are detected if omitted.
    """
    measures = [name for pattern in patterns for name in pattern.measures]

    def select_output(df: DataFrame) -> DataFrame:
        return df.filter(IS_ON_VIEW_DATE).selectExpr(*transactions.columns, *measures)

    def scan_rows(df: DataFrame) -> DataFrame:
        for pattern in patterns:
            df = pattern.prepare(df)
        for pattern in patterns:
            df = pattern.scan(df)
        return select_output(df)

    def scan_preaggregated(df: DataFrame) -> DataFrame:
        df = materialize(df, "busy-days")
        scan_results = (pattern.scan(pattern.summarise(df)) for pattern in patterns)
        measures_per_second = (
            union_all(scan_results)
            .filter(IS_ON_VIEW_DATE)
            .dropna(how="all", subset=measures)
            .groupBy(*CARD_TIME_KEY)
            .agg(*(F.expr(f"max({name}) AS {name}") for name in measures))
        )
        return select_output(skew_join(df, measures_per_second, CARD_TIME_KEY, "left"))

    views = build_daily_card_views(
        transactions, max(pattern.lookback for pattern in patterns), view_filter
    )
    if busy_days is None:
        busy_days = HotKeys.find(
            views, CARD_DAY_KEY, window_limit(transactions.sparkSession)
        )
    return busy_days.route(views, scan_rows, scan_preaggregated)


def build_daily_card_views(
    transactions: DataFrame, lookback: int, view_filter: Column | None = None
) -> DataFrame:
    """Build daily views of card activity, each with that day's rows and their lookback rows."""
    views = daily_views(
        transactions.filter(has_card_and_time()), "trans_date", lookback
    )
    return views if view_filter is None else views.filter(view_filter)


def card_day_window(*order_by: str) -> WindowSpec:
    """Return an ordered window partitioned by card and view date."""
    return Window.partitionBy(*CARD_DAY_KEY).orderBy(*order_by)


def running_sum_until(value_col: str, seconds_ago: int) -> Column:
    """Sum a column over the card-day's rows that are at least ``seconds_ago`` seconds old."""
    frame = card_day_window("second").rangeBetween(
        Window.unboundedPreceding, -seconds_ago
    )
    return F.zeroifnull(F.sum(value_col).over(frame))


def range_sum(value_col: str, min_age: int, max_age: int) -> Column:
    """Sum a column over the rows from ``min_age`` to ``max_age`` seconds old, inclusive.

    Subtracts two running totals because Spark would recompute a sliding frame for every row.
    """
    return running_sum_until(value_col, min_age) - running_sum_until(
        value_col, max_age + 1
    )


def last_attempts_per_second(views: DataFrame) -> DataFrame:
    """Keep only the attempts per card and second that can be predecessors of a later second."""
    order_by = [F.desc(name) for name in ATTEMPT_ORDER[1:]]
    attempts = views.select(*CARD_DAY_KEY, *ATTEMPT_ORDER)
    return top_n_per_key(
        attempts, [*CARD_DAY_KEY, "trans_date"], order_by, len(PREDECESSORS), "position"
    )


def evaluate_predecessors(
    views: DataFrame, attempt: Column, expr: Column, name: str
) -> DataFrame:
    """Add column ``name`` by evaluating ``expr`` on the four attempts before each row's second.

    ``expr`` references them through the ``PREDECESSORS`` columns. Each is a lagged ``attempt``
    struct, which must include ``trans_date``. The lags are only correct for the first row of each
    second, so its result is propagated to the other rows in that second.
    """
    window = card_day_window(*ATTEMPT_ORDER)
    lags = {
        p: F.lag("attempt", n).over(window) for n, p in enumerate(PREDECESSORS, start=1)
    }
    is_first_in_second = F.expr("p1.trans_date < trans_date")
    last_result = F.last(
        F.when(is_first_in_second, F.struct(expr.alias("verdict"))), ignorenulls=True
    )
    return (
        views.withColumn("attempt", attempt)
        .withColumns(lags)
        .withColumn(name, last_result.over(card_day_window("trans_date"))["verdict"])
        .drop("attempt", *PREDECESSORS)
    )
