"""Streaming version of the full warehouse pipeline, triggered by file arrivals."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.plans import reports
from nightledger.plans.nightly import create_missing_tables, load_all_sources
from nightledger.sources.changes import Source
from nightledger.sources.inbox import Inbox
from nightledger.storage.warehouse import Load, Table, Warehouse
from nightledger.streaming.runner import follow

ARRIVALS = Table("arrivals", "folder string, file_name string, is_file boolean")


def keep_warehouse_live(
    arrivals: DataFrame,
    warehouse: Warehouse,
    source: Source,
    inbox_of: Callable[[DataFrame], Inbox],
    clock: Callable[[], datetime],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges sources, loads complete days and reports after each micro-batch.

    ``arrivals`` is a stream of directory entries, and ``inbox_of`` builds an inbox from all entries
    received so far. A day is loaded only once all three feeds have arrived. Unlike the nightly run,
    this also re-evaluates earlier days affected by late-arriving transactions, so the stored
    findings do not depend on how the files were split across micro-batches.
    """

    def record_arrivals(load: Load, batch: DataFrame) -> None:
        create_missing_tables(load)
        load.append(ARRIVALS, batch.select("folder", "file_name", "is_file"))

    def load_and_report() -> None:
        load_all_sources(warehouse, source, inbox_of(warehouse.read(ARRIVALS)), clock())
        reports.report_pending_days(warehouse, correct_earlier=True)

    return follow(
        arrivals,
        warehouse,
        "live_warehouse",
        record_arrivals,
        interval=interval,
        afterwards=load_and_report,
    )
