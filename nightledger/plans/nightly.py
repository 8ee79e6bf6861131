"""Nightly pipeline: ingest source changes and daily files, then publish fraud reports."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger import model
from nightledger.concurrency import run_in_parallel
from nightledger.plans import control
from nightledger.plans.dimensions import merge_source
from nightledger.plans.drops import ingest_inbox
from nightledger.plans.reports import report_pending_days
from nightledger.sources.changes import Source
from nightledger.sources.inbox import FolderInbox, Inbox
from nightledger.storage.warehouse import Load, Warehouse

DECLARED_TABLES = (
    model.TRANSACTIONS,
    model.REJECTED_LINES,
    model.BLACKLIST,
    model.TERMINALS.history,
    model.FILE_AUDIT,
    model.FINDINGS,
    model.FRAUD_REPORT,
)


def run_nightly(
    spark: SparkSession,
    source: Source,
    inbox: Inbox | str,
    location: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Update the warehouse at ``location`` and return the latest report written by this run.

    ``inbox`` is an input folder path or an ``Inbox``. The result is empty if no day was pending.
    ``run_time`` defaults to now. An interrupted run is safe to retry: the retry reuses the original
    run time, skips completed steps, and produces the same tables as an uninterrupted run.
    """
    warehouse = Warehouse(spark, location)
    resolved_inbox = FolderInbox(spark, inbox) if isinstance(inbox, str) else inbox
    with warehouse.load() as load:
        create_missing_tables(load)
        run_time = control.begin_run(load, "nightly", run_time)
    load_all_sources(warehouse, source, resolved_inbox, run_time)
    reported_days = report_pending_days(warehouse)
    with warehouse.load() as load:
        control.finish_run(load, "nightly")
    return warehouse.read(model.FRAUD_REPORT, reported_days[-1:])


def load_all_sources(
    warehouse: Warehouse, source: Source, inbox: Inbox, run_time: datetime
) -> list[date]:
    """Merge the three source tables and ingest the inbox in parallel. Return the days loaded."""
    merge_tasks = [
        partial(merge_source, warehouse, dimension, source(dimension), run_time)
        for dimension in model.SOURCE_DIMENSIONS
    ]
    return run_in_parallel(
        warehouse.spark, [partial(ingest_inbox, warehouse, inbox), *merge_tasks]
    )[0]


def create_missing_tables(load: Load) -> None:
    """Create any declared tables and watermarks that do not exist yet."""
    for table in DECLARED_TABLES:
        load.create(table)
    for name in (*(d.name for d in model.SOURCE_DIMENSIONS), control.DAILY_FILES):
        control.ensure_watermark(load, name)
