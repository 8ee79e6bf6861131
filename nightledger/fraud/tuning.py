"""Evaluate the fraud rules against disputes later raised by cardholders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.rules import (
    Lookbacks,
    Rule,
    compute_behaviour_flags,
    is_flagged,
    multi_city_hit,
    probing_hit,
)


def backtest_lookbacks(
    transactions: DataFrame,
    terminals: DataFrame,
    multi_city: Sequence[int] = (900, 1800, 3600, 7200),
    probing: Sequence[int] = (300, 600, 1200, 2400),
) -> DataFrame:
    """Count rule 3 and 4 hits for each lookback window in a single pass. No owner is required."""
    settings = [(Rule.MULTI_CITY, s) for s in multi_city] + [
        (Rule.PROBING, s) for s in probing
    ]
    stack_args = ", ".join(f"{rule.value}S, {seconds}" for rule, seconds in settings)
    settings_expr = (
        f"stack({len(settings)}, {stack_args}) AS (event_type, window_seconds)"
    )
    setting_keys = ["event_type", "window_seconds"]

    max_lookbacks = Lookbacks(max(multi_city), max(probing))
    flags = compute_behaviour_flags(transactions, terminals, max_lookbacks)
    candidates = flags.filter(f"{Rule.MULTI_CITY.flag} OR probe IS NOT NULL")
    matches_rule = F.when(
        F.col("event_type") == Rule.MULTI_CITY.value, multi_city_hit("window_seconds")
    ).otherwise(probing_hit("window_seconds"))
    totals = (
        candidates.selectExpr("*", settings_expr)
        .filter(matches_rule)
        .groupBy(*setting_keys)
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("count(DISTINCT card_num) AS cards"),
            F.expr("count_if(disputed) AS disputed_hits"),
        )
    )
    all_settings = transactions.sparkSession.sql(f"SELECT {settings_expr}")
    return all_settings.join(totals, setting_keys, "left").fillna(0)


def build_dispute_scorecard(flags: DataFrame) -> DataFrame:
    """Compute precision and recall per rule, and for ``any`` rule, on rows with a known outcome.

    ``sole_hits`` counts the hits that no other rule flags, which would be lost without the rule.
    """
    flag_columns = {**{rule.label: rule.flag for rule in Rule}, "any": "flagged"}
    score_structs = ", ".join(
        f"""named_struct(
            'rule_name', '{name}',
            'hits', count_if({flag}),
            'sole_hits', count_if({flag} AND rules_hit = 1),
            'disputed_hits', count_if({flag} AND disputed),
            'hit_precision', try_divide(count_if({flag} AND disputed), count_if({flag})),
            'dispute_recall', try_divide(count_if({flag} AND disputed), count_if(disputed)))"""
        for name, flag in flag_columns.items()
    )
    rules_hit = F.expr(" + ".join(f"CAST({rule.flag} AS int)" for rule in Rule))
    return (
        flags.filter("disputed IS NOT NULL")
        .withColumns({"flagged": is_flagged(), "rules_hit": rules_hit})
        .agg(F.expr(f"array({score_structs}) AS scores"))
        .select(F.inline("scores"))
    )
