"""Audits of the daily feed files, covering information that the loads do not capture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.clock import day_array
from nightledger.functions.feeds import is_new_listing
from nightledger.history.states import get_current_rows
from nightledger.operators.rows import distinct_days


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find terminals added, removed or changed between consecutive daily snapshots.

    Each row is emitted twice: as ``now`` for its own snapshot and as ``before`` for the next. This
    compares all days in one aggregation pass without collecting a terminal's rows in one partition.
    """
    days = day_array(distinct_days(snapshots, "file_dt"))
    diff_keys = ["position", "terminal_id"]
    presence_flags = [
        F.expr("bool_or(now) AS now"),
        F.expr("bool_or(before) AS before"),
    ]
    has_mismatch = F.expr("bool_or(now != before)")
    stack_expr = (
        "stack(2, next - 1, true, false, next, false, true) AS (position, now, before)"
    )
    change_type = "CASE WHEN NOT before THEN 'added' WHEN NOT now THEN 'removed' ELSE 'changed' END"
    return (
        snapshots.filter("terminal_id IS NOT NULL")
        .withColumn("next", F.array_position(days, F.col("file_dt")).cast("int"))
        .selectExpr("*", stack_expr)
        .groupBy(*diff_keys, "terminal_city", "terminal_type", "terminal_address")
        .agg(*presence_flags)
        .groupBy(*diff_keys, "terminal_city")
        .agg(*presence_flags, has_mismatch.alias("differs"))
        .groupBy(*diff_keys)
        .agg(
            *presence_flags,
            F.expr("bool_or(differs) AS differs"),
            has_mismatch.alias("moved"),
        )
        .filter("differs")
        .select(
            F.get(days, "position").alias("file_dt"),
            "terminal_id",
            F.get(days, F.expr("position - 1")).alias("previous_dt"),
            F.expr(f"{change_type} AS change_type"),
            F.expr("now AND before AND moved AS moved"),
        )
        .dropna(subset=["file_dt", "previous_dt"])
    )


def find_skipped_passports(file_rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Find passports in blacklist files that are never loaded, and count their current holders."""
    skipped_passports = (
        file_rows.filter("passport_num IS NOT NULL")
        .groupBy("passport_num")
        .agg(
            F.expr("min(file_dt) AS first_file_dt"),
            F.expr("count(DISTINCT file_dt) AS files"),
            F.expr("min(entry_ts) AS first_entry_ts"),
            F.bool_or(is_new_listing()).alias("loaded"),
        )
        .filter("NOT loaded")
        .drop("loaded")
    )
    holder_counts = (
        get_current_rows(clients, "client_id", "passport_num")
        .groupBy("passport_num")
        .agg(F.expr("count(*) AS holders"))
    )
    return skipped_passports.join(holder_counts, "passport_num", "left").fillna(
        {"holders": 0}
    )
