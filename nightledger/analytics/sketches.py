"""Approximate aggregations using fixed-size sketches that are built per partition and merged."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.banking import is_success
from nightledger.functions.clock import day_of
from nightledger.history.cities import get_successes_with_city
from nightledger.storage.warehouse import Table

ACTIVE_CARD_SKETCHES = Table(
    "active_card_sketches", "terminal_city string, trans_dt date, sketch binary"
)
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.1%.
_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# At or above this magnitude, a double cannot reliably distinguish amounts with two decimal places.
_INEXACT_AMOUNT_THRESHOLD = 10**13
# Number of intermediate groups for merging frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def active_card_sketches(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of cards with a successful transaction, per city and day."""
    return (
        get_successes_with_city(transactions.filter("card_num IS NOT NULL"), terminals)
        .groupBy("terminal_city", day_of("trans_date").alias("trans_dt"))
        .agg(F.hll_sketch_agg(F.xxhash64("card_num"), _SKETCH_BITS).alias("sketch"))
    )


def estimate_active_cards_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct cards per city over an inclusive date range, using only the sketches."""
    return (
        sketches.filter(f"trans_dt BETWEEN DATE '{start_date}' AND DATE '{end_date}'")
        .groupBy("terminal_city")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS cards"))
    )


def estimate_trailing_active_cards(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct cards for each city and day that has a sketch."""
    return (
        sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("terminal_city", F.expr("date_add(trans_dt, age) AS trans_dt"))
        .agg(
            F.expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS cards_day"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS cards_week"),
        )
        .filter("cards_day IS NOT NULL")
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of successful transaction amounts per day and operation type.

    Each estimate is an amount present in the input. The sketch uses doubles, so estimates large
    enough to lose precision are mapped back to an actual amount. Data skipping on file statistics
    makes that second scan nearly free.
    """
    group_cols = ["trans_dt", "oper_type"]
    amounts = (
        transactions.filter(is_success())
        .filter("trans_date IS NOT NULL AND oper_type IS NOT NULL AND amt IS NOT NULL")
        .withColumns(
            {"trans_dt": day_of("trans_date"), "estimate": F.expr("double(amt)")}
        )
    )
    percentiles = F.percentile_approx(
        "estimate", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    estimates = (
        amounts.groupBy(*group_cols)
        .agg(F.expr("count(*) AS transactions"), percentiles.alias("estimates"))
        .selectExpr(
            *group_cols, "transactions", "posexplode(estimates) AS (position, estimate)"
        )
    )
    large_amounts = (
        amounts.filter(
            f"amt >= {_INEXACT_AMOUNT_THRESHOLD}.00 OR amt <= -{_INEXACT_AMOUNT_THRESHOLD}.00"
        )
        .groupBy(*group_cols, "estimate")
        .agg(F.expr("min(amt) AS amt"))
    )
    amount_expr = "coalesce(amt, try_cast(estimate AS decimal(18,2)))"
    pivot_exprs = (
        f"max(IF(position = {i}, {amount_expr}, NULL)) AS {name}"
        for i, name in enumerate(QUANTILES)
    )
    return (
        estimates.join(large_amounts, [*group_cols, "estimate"], "left")
        .groupBy(*group_cols, "transactions")
        .agg(*map(F.expr, pivot_exprs))
    )


def find_heavy_hitters(
    transactions: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find cards and terminals with at least ``min_share`` of all rows in a single pass.

    The count error is at most ``tolerance`` times the total row count. Entities with a share below
    ``min_share - tolerance`` are never returned.
    """
    # An n-item sketch has an error below 3/n of all rows; half the tolerance is a safety margin.
    top_k = int(1 / (min_share - tolerance)) + 2
    max_tracked = max(int(8 / tolerance), top_k)
    entities = transactions.selectExpr(
        "stack(2, 'card', card_num, 'terminal', terminal) AS (entity_type, entity_id)",
        f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group",
    )
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(summary, {max_tracked}), {top_k})"
    )
    return (
        entities.groupBy("entity_type", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(entity_id, {max_tracked}) AS summary"),
            F.expr("count(*) AS total"),
        )
        .groupBy("entity_type")
        .agg(F.expr(f"{top_k_expr} AS frequent"), F.expr("sum(total) AS total"))
        .selectExpr(
            "entity_type", "total", "inline(frequent) AS (entity_id, transactions)"
        )
        .filter(
            f"entity_id IS NOT NULL AND transactions >= {min_share - tolerance / 2} * total"
        )
        .drop("total")
    )
