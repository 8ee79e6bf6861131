"""Checks for duplicate, late-arriving and malformed rows in the stored transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.banking import is_success, sum_money
from nightledger.functions.clock import day_of
from nightledger.history.cities import city_ranges
from nightledger.model import TRANSACTION_COLUMNS

# Values that load without errors but cause a fraud rule to skip or misclassify a transaction.
BLIND_SPOT_CONDITIONS = {
    "no_time": "trans_date IS NULL",
    "no_card": "card_num IS NULL",
    "padded_card": "card_num != trim(card_num)",
    "misspelt_success": "upper(trim(oper_result)) = 'SUCCESS' AND oper_result != 'SUCCESS'",
    "no_amount": "amt IS NULL",
    "no_city": "least_city IS NULL",
    "ambiguous_city": "least_city != greatest_city",
}


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Find duplicate ids. ``variants`` is 1 for exact duplicates and higher for conflicts."""
    return (
        transactions.filter("trans_id IS NOT NULL")
        .groupBy("trans_id")
        .agg(
            F.expr("count(*) AS row_count"),
            F.count_distinct(F.struct(*TRANSACTION_COLUMNS)).alias("variants"),
            F.expr("min(load_dt) AS first_load_dt"),
            F.expr("max(load_dt) AS last_load_dt"),
        )
        .filter("row_count > 1")
    )


def summarize_arrival_lags(transactions: DataFrame) -> DataFrame:
    """Count the rows loaded before, on and after each transaction date."""
    load_totals = transactions.groupBy(
        day_of("trans_date").alias("trans_dt"), "load_dt"
    ).agg(F.expr("count(*) AS rows"), sum_money(where=is_success()).alias("amt"))
    report_days = transactions.selectExpr(
        "load_dt AS trans_dt", "true AS has_report"
    ).distinct()
    return (
        load_totals.filter("trans_dt IS NOT NULL")
        .withColumn("lag", F.datediff("load_dt", "trans_dt"))
        .groupBy("trans_dt")
        .agg(
            F.expr("sum(IF(lag < 0, rows, 0)) AS early_rows"),
            F.expr("sum(IF(lag = 0, rows, 0)) AS on_time_rows"),
            F.expr("sum(IF(lag > 0, rows, 0)) AS late_rows"),
            F.expr("max(lag) AS max_lag_days"),
            sum_money(where=F.expr("lag > 0")).alias("late_success_amount"),
        )
        .join(report_days, "trans_dt", "left")
        .fillna({"has_report": False})
    )


def count_blind_spots(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Count total rows and rows matching each of the ``BLIND_SPOT_CONDITIONS``, per load date."""
    cities = city_ranges(terminals).salted_for(transactions, "terminal")
    with_city = cities.look_up(transactions, "trans_date", "terminal", how="left")
    counts = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in BLIND_SPOT_CONDITIONS.items()
    )
    return with_city.groupBy("load_dt").agg(F.expr("count(*) AS transactions"), *counts)
