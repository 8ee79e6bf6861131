"""Daily fraud findings and the cumulative reports published from them."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.fraud.rules import (
    DEFAULT_LOOKBACKS,
    Lookbacks,
    compute_rule_flags,
    explode_rule_hits,
)
from nightledger.functions.clock import day_array, day_of, expand_days, on_days
from nightledger.model import FINDING_COLUMNS, Ledger
from nightledger.operators.ordered import top_n_per_key
from nightledger.operators.rows import union_all


def findings(
    ledger: Ledger,
    days: Collection[date],
    *,
    as_delivered: bool = False,
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return one row per rule hit for transactions on ``days``, using a single query plan.

    With ``as_delivered``, each day uses only the transactions loaded by then, as its nightly run
    did. ``also`` lists additional transaction columns to keep.
    """
    view_filter = on_days("view_dt", days)
    if as_delivered:
        view_filter &= F.expr("load_dt <= view_dt")
    if days:
        ledger = _prune_history(
            ledger, min(expand_days(days, -lookbacks.longest)), max(days)
        )
    hits = explode_rule_hits(
        compute_rule_flags(ledger, lookbacks, view_filter), ledger.blacklist
    )
    dated_hits = hits.withColumns(
        {"event_dt": F.col("trans_date"), "report_dt": day_of("trans_date")}
    )
    return dated_hits.select(*also, *FINDING_COLUMNS)


def build_cumulative_reports(
    daily_findings: DataFrame, days: Collection[date]
) -> DataFrame:
    """Build a report for each of ``days`` with all findings up to and including that day."""
    return (
        daily_findings.withColumn("report_dt", F.explode(day_array(days)))
        .filter("CAST(event_dt AS date) <= report_dt")
        .select(*FINDING_COLUMNS)
    )


def diff_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct findings whose row counts differ before and after a rebuild."""
    tagged = [
        before.withColumn("rebuilt", F.lit(False)),
        after.withColumn("rebuilt", F.lit(True)),
    ]
    return (
        union_all(tagged)
        .groupBy(*FINDING_COLUMNS)
        .agg(
            F.expr("count_if(NOT rebuilt) AS rows_before"),
            F.expr("count_if(rebuilt) AS rows_after"),
        )
        .filter("rows_before != rows_after")
    )


def sample_for_review(
    daily_findings: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_stratum`` distinct findings per day and rule.

    Findings are ranked by hash, so the sample is deterministic regardless of row order.
    """
    strata_cols = ["report_dt", "event_type"]
    population = daily_findings.distinct()
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(*FINDING_COLUMNS)))
    sample = top_n_per_key(
        population, strata_cols, [row_hash, *FINDING_COLUMNS], per_stratum, "draw"
    )
    stratum_sizes = population.groupBy(*strata_cols).agg(
        F.expr("count(*) AS stratum_size")
    )
    return sample.join(stratum_sizes, strata_cols).select(
        *FINDING_COLUMNS, "stratum_size"
    )


def _prune_history(ledger: Ledger, start: date, end: date) -> Ledger:
    """Drop dimension versions outside the date range so nightly joins do not grow with history."""
    in_period = f"effective_to >= TIMESTAMP_NTZ '{start}' AND date(effective_from) <= DATE '{end}'"
    histories = (ledger.cards, ledger.accounts, ledger.clients, ledger.terminals)
    return Ledger(
        ledger.transactions, *(h.filter(in_period) for h in histories), ledger.blacklist
    )
