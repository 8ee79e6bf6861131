"""Spending analysis around risk events: blacklistings, phone number changes and first disputes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.ownership import OwnershipChain
from nightledger.functions.banking import has_card_and_time, is_success, sum_money
from nightledger.functions.clock import DAY_SECONDS
from nightledger.operators.ordered import RunningAggregator, run_in_key_order
from nightledger.operators.rows import union_all
from nightledger.operators.skew import skew_join, spread_join
from nightledger.storage.scratch import materialize


def compute_blacklist_exposure(
    transactions: DataFrame,
    ownership: OwnershipChain,
    blacklist: DataFrame,
    days_before: int = 7,
) -> DataFrame:
    """Aggregate spending per blacklisted passport, shortly before and since its first listing."""
    spending = ownership.with_listings(blacklist).owned_successes(transactions)
    since_listing = F.expr("CAST(trans_date AS date) >= listed_dt")
    return (
        spending.filter(
            f"CAST(trans_date AS date) >= date_sub(listed_dt, {days_before})"
        )
        .groupBy(F.expr("passport AS passport_num"), "listed_dt")
        .agg(
            F.count_if(~since_listing).alias("before_rows"),
            sum_money(where=~since_listing).alias("before_amount"),
            F.count_if(since_listing).alias("since_rows"),
            sum_money(where=since_listing).alias("since_amount"),
        )
    )


def compute_spending_around_changes(
    changes: DataFrame,
    client_transactions: DataFrame,
    seconds_before: int = 7 * DAY_SECONDS,
    seconds_after: int = DAY_SECONDS,
) -> DataFrame:
    """Aggregate spending before and after each (``client_id``, ``changed_at``).

    Changes with no transactions in the following period are omitted. To avoid a range join, each
    change adds three marker rows to its client's timeline, and the period totals are computed as
    differences between the running totals at those markers.
    """
    changes = materialize(changes, "changes")
    markers = changes.selectExpr(
        "client_id",
        "changed_at",
        f"""stack(3,
            'start', changed_at - INTERVAL {seconds_before} SECONDS,
            'change', changed_at,
            'end', changed_at + INTERVAL {seconds_after} SECONDS) AS (marker, trans_date)""",
    )
    spending = (
        skew_join(
            client_transactions,
            changes.select("client_id").distinct(),
            "client_id",
            "left_semi",
        )
        .groupBy("client_id", "trans_date")
        .agg(F.expr("count(*) AS spent_rows"), sum_money().alias("spent_amount"))
    )

    def signed_total(start: str, end: str, total_col: str) -> Column:
        return F.expr(
            f"CASE marker WHEN '{end}' THEN {total_col} WHEN '{start}' THEN -{total_col} END"
        )

    def aggregate_periods(
        timeline: DataFrame, running_agg: RunningAggregator
    ) -> DataFrame:
        # Markers have null spent_rows, so they sort before spending rows with the same timestamp.
        running_totals = running_agg(
            timeline,
            ["trans_date", "spent_rows", "marker"],
            rows_so_far=(F.sum, "spent_rows"),
            amount_so_far=(F.sum, "spent_amount"),
        )
        periods = {"after": ("change", "end"), "before": ("start", "change")}
        measures = []
        for period, bounds in periods.items():
            row_count = F.coalesce(
                F.sum(signed_total(*bounds, "rows_so_far")), F.lit(0)
            )
            amount = sum_money(signed_total(*bounds, "amount_so_far"))
            measures += [
                row_count.alias(f"{period}_rows"),
                amount.alias(f"{period}_amount"),
            ]
        return (
            running_totals.filter("marker IS NOT NULL")
            .groupBy("client_id", "changed_at")
            .agg(*measures)
        )

    timelines = materialize(union_all([markers, spending]), "spending")
    return run_in_key_order(timelines, ["client_id"], aggregate_periods).filter(
        "after_rows > 0"
    )


def find_common_purchase_points(
    transactions: DataFrame,
    seconds_before: int = 14 * DAY_SECONDS,
    min_victims: int = 3,
) -> DataFrame:
    """Find likely skimmers: terminals used by several cards shortly before their first dispute."""
    valid_rows = transactions.filter(has_card_and_time())
    victims = (
        valid_rows.filter("disputed")
        .groupBy("card_num")
        .agg(F.expr("min(trans_date) AS dispute"))
    )
    visits = valid_rows.filter(is_success()).filter("terminal IS NOT NULL")
    is_exposed = f"trans_date < dispute AND trans_date >= dispute - INTERVAL {seconds_before} SECONDS"
    return (
        spread_join(visits, victims, "card_num", "trans_date", "left")
        .groupBy("terminal", "card_num")
        .agg(F.expr(f"bool_or({is_exposed}) AS exposed"))
        .groupBy("terminal")
        .agg(F.expr("count(*) AS cards"), F.expr("count_if(exposed) AS victim_cards"))
        .filter(f"victim_cards >= {min_victims}")
        .withColumn("victim_share", F.expr("victim_cards / cards"))
    )
