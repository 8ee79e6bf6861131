"""Write fraud reports for pending days and recompute findings for late-arriving transactions.

Findings are stored once, partitioned by transaction date. Published reports are cumulative, so
each includes all earlier findings. Later days do not change a report once it is published.
"""

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.fraud import report
from nightledger.fraud.rules import DEFAULT_LOOKBACKS, Rule
from nightledger.functions.clock import expand_days
from nightledger.model import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    FINDINGS,
    FRAUD_REPORT,
    TERMINALS,
    TRANSACTIONS,
    Ledger,
)
from nightledger.operators.ordered import daily_views
from nightledger.operators.rows import distinct_days, create_small_df
from nightledger.plans import control
from nightledger.storage.warehouse import Load, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Control table: the latest load date reflected in each day's findings.
DELIVERIES_SEEN = "deliveries_seen"
# Control table: each day's latest fact folder as of the last time all findings were up to date.
FACTS_CHECKED = "facts_checked"


def required_fact_days(days: Collection[date]) -> set[date]:
    """Return the fact partition dates needed to evaluate ``days``, including the lookback."""
    return expand_days(days, -DEFAULT_LOOKBACKS.longest)


def read_ledger(snapshot: Snapshot, days: Collection[date] | None = None) -> Ledger:
    """Read the fraud rules' inputs. If ``days`` is set, prune facts to the required partitions."""
    transactions_df = snapshot.read(
        TRANSACTIONS, None if days is None else required_fact_days(days)
    )
    history_dfs = (
        snapshot.read(d.history) for d in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)
    )
    return Ledger(transactions_df, *history_dfs, snapshot.read(BLACKLIST))


def write_findings(
    load: Load, days: Collection[date], *, as_delivered: bool = False
) -> None:
    """Evaluate the rules for ``days`` and overwrite their findings, even with an empty result."""
    findings_df = report.findings(
        read_ledger(load, days), days, as_delivered=as_delivered
    )
    _store_findings(load, findings_df, days, own_day=as_delivered)


def write_findings_during_copy(
    load: Load,
    ledger: Ledger,
    copy_ledger: Callable[[], None],
    load_dates: Collection[date] | None = None,
) -> None:
    """Write findings for every load date in ``ledger``, in parallel with ``copy_ledger``.

    ``load_dates`` defaults to the distinct load dates of the ledger's transactions.
    """

    def evaluate_rules() -> None:
        days = (
            distinct_days(ledger.transactions, "load_dt")
            if load_dates is None
            else load_dates
        )
        _store_findings(load, report.findings(ledger, days), days, own_day=False)

    run_in_parallel(load.spark, [copy_ledger, evaluate_rules])
    _mark_up_to_date(load)


def write_reports(load: Load, days: Collection[date]) -> None:
    """Publish the cumulative report for each of ``days`` from the stored findings."""
    load.replace(
        FRAUD_REPORT, report.build_cumulative_reports(load.read(FINDINGS), days), days
    )


def report_pending_days(
    warehouse: Warehouse, *, cumulative: bool = True, correct_earlier: bool = False
) -> list[date]:
    """Write the findings and report for every pending day, then dequeue and return those days.

    If ``cumulative`` is false, only findings are stored; any report can be derived from them. If
    ``correct_earlier`` is true, the same pass recomputes days affected by late transactions.
    """
    days = control.pending_days(warehouse)
    if not days:
        return []
    with warehouse.load() as load:
        if correct_earlier:
            write_findings(load, {*days, *outdated_days(load)})
            _mark_up_to_date(load)
        else:
            write_findings(load, days)
        if cumulative:
            write_reports(load, days)
        control.clear_pending(load, days)
    log.info("Reported %s", ", ".join(map(str, days)))
    return days


def outdated_days(snapshot: Snapshot) -> list[date]:
    """Return evaluated days that late data may affect, directly or via a lookback across midnight.

    Only fact partitions written since the last correction are read.
    """
    watermark_by_day = {
        date.fromisoformat(day): date.fromisoformat(load_date)
        for day, load_date in snapshot.control(DELIVERIES_SEEN).items()
    }
    if not watermark_by_day:
        return []
    checked_folders = snapshot.control(FACTS_CHECKED)
    latest_folders = snapshot.latest_writes(TRANSACTIONS)
    changed_days = [
        day
        for day, folder in latest_folders.items()
        if checked_folders.get(str(day)) != folder
    ]
    late_df = snapshot.read(
        TRANSACTIONS, None if snapshot.is_attached(TRANSACTIONS) else changed_days
    ).filter(
        f"load_dt > DATE '{min(watermark_by_day.values())}' AND load_dt > CAST(trans_date AS date)"
    )
    views_df = daily_views(late_df, "trans_date", DEFAULT_LOOKBACKS.longest)
    latest_load_dates = views_df.groupBy("view_dt").agg(F.max("load_dt")).collect()
    return sorted(
        day
        for day, load_date in latest_load_dates
        if day in watermark_by_day and load_date > watermark_by_day[day]
    )


def rebuild_outdated_days(warehouse: Warehouse) -> DataFrame:
    """Recompute days affected by late-arriving transactions and return the changed findings.

    Other days and previously published reports are left unchanged. The corrected findings appear
    in all subsequent reports.
    """
    days = outdated_days(warehouse)
    previous_findings_df = warehouse.read(FINDINGS, days)
    if days:
        with warehouse.load() as load:
            write_findings(load, days)
            _mark_up_to_date(load)
        log.info("Rebuilt the findings of %s", ", ".join(map(str, days)))
    return report.diff_findings(previous_findings_df, warehouse.read(FINDINGS, days))


def report_summary(snapshot: Snapshot) -> DataFrame:
    """Return each completed report's attempt number and carried-over and same-day finding counts."""
    completed_df = create_small_df(
        snapshot.spark,
        control.reported_days(snapshot).items(),
        "report_dt date, attempt int",
    )
    is_same_day = "CAST(event_dt AS date) = report_dt"
    rule_count_exprs = (
        f"count_if({is_same_day} AND event_type = {r.value}) AS {r.label}_rows"
        for r in Rule
    )
    counts_df = (
        snapshot.read(FRAUD_REPORT)
        .groupBy("report_dt")
        .agg(
            F.expr(f"count_if(NOT {is_same_day}) AS carried_rows"),
            *map(F.expr, rule_count_exprs),
        )
    )
    return completed_df.join(counts_df, "report_dt", "left").fillna(0)


def _store_findings(
    load: Load, findings_df: DataFrame, days: Collection[date], own_day: bool
) -> None:
    """Store findings and each day's watermark: that day if ``own_day``, else the latest load date."""
    load.replace(FINDINGS, findings_df, days)
    latest_load_date = max([*control.loaded_days(load), *days], default=None)
    for day in days:
        load.record(DELIVERIES_SEEN, day, str(day if own_day else latest_load_date))


def _mark_up_to_date(load: Load) -> None:
    """Mark all evaluated days as up to date, so the next check reads only newer loads."""
    watermark_by_day = load.control(DELIVERIES_SEEN)
    latest_load_date = max(watermark_by_day.values(), default=None)
    for day in watermark_by_day:
        load.record(DELIVERIES_SEEN, day, latest_load_date)
    for day, folder in load.latest_writes(TRANSACTIONS).items():
        load.record(FACTS_CHECKED, day, folder)
