"""Risk rankings and investigation cases built from ``rules.compute_rule_flags``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.fraud.rules import Rule, is_flagged
from nightledger.functions.banking import sum_money
from nightledger.functions.clock import DAY_SECONDS
from nightledger.history.cities import build_city_timeline, with_city
from nightledger.operators.ordered import merge_spans, time_bucket, top_n_per_key
from nightledger.operators.skew import skew_join
from nightledger.storage.scratch import materialize


def get_riskiest_clients(flags: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top clients, ranked by distinct rules triggered and then by flagged amount."""
    rules_hit_sql = " + ".join(f"CAST(bool_or({rule.flag}) AS int)" for rule in Rule)
    client_totals = (
        flags.filter(is_flagged())
        .groupBy("client_id")
        .agg(
            F.expr(f"{rules_hit_sql} AS rules_hit"),
            F.expr("count(*) AS flagged_rows"),
            sum_money().alias("flagged_amount"),
            F.expr("max(trans_date) AS last_flagged"),
        )
    )
    order_by = [F.desc("rules_hit"), F.desc("flagged_amount"), "client_id"]
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("risk_rank")
    return client_totals.orderBy(*order_by).limit(top_n).select(rank, "*")


def get_riskiest_terminals(
    flags: DataFrame, terminals: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the terminals with the most flagged rows in each city.

    A relocated terminal is ranked separately in each of its cities.
    """
    totals = (
        with_city(flags, build_city_timeline(terminals))
        .groupBy("terminal_city", "terminal")
        .agg(
            F.expr("count(*) AS total_rows"),
            F.count_if(is_flagged()).alias("flagged_rows"),
        )
        .filter("flagged_rows > 0")
    )
    order_by = [F.desc("flagged_rows"), "total_rows", "terminal"]
    return top_n_per_key(
        totals, ["terminal_city"], order_by, top_n, "city_rank"
    ).selectExpr(
        "terminal_city",
        "city_rank",
        "terminal",
        "total_rows",
        "flagged_rows",
        "flagged_rows / total_rows AS flagged_share",
    )


def sessionize_cases(flags: DataFrame, gap_seconds: int = DAY_SECONDS) -> DataFrame:
    """Sessionize each client's flagged rows, across cards, into cases split by inactivity gaps."""
    card_buckets = materialize(
        flags.filter(is_flagged())
        .groupBy(
            "client_id",
            time_bucket("trans_date", gap_seconds).alias("cell"),
            "card_num",
        )
        .agg(
            F.expr("min(trans_date) AS opened"),
            F.expr("max(trans_date) AS closed"),
            F.expr("count(*) AS flagged_rows"),
            sum_money().alias("amount"),
            *(F.bool_or(rule.flag).alias(rule.flag) for rule in Rule),
        ),
        "flagged-cells",
    )
    intervals = card_buckets.select("client_id", "opened", "closed")
    sessions = merge_spans(intervals, ["client_id"], "opened", "closed", gap_seconds)
    rule_names_sql = ", ".join(
        f"IF(bool_or({rule.flag}), '{rule.value}', NULL)" for rule in Rule
    )
    return (
        skew_join(
            card_buckets, sessions.drop("opened", "closed"), ["client_id", "cell"]
        )
        .groupBy("client_id", F.expr("chain_start AS opened"))
        .agg(
            F.expr("max(closed) AS closed"),
            F.expr("sum(flagged_rows) AS flagged_rows"),
            F.expr("count(DISTINCT card_num) AS cards"),
            sum_money("amount").alias("amount"),
            F.expr(f"concat_ws(',', {rule_names_sql}) AS rules"),
        )
    )
