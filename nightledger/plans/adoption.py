"""Bootstrap a warehouse from tables populated by another system."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from nightledger.concurrency import run_in_parallel
from nightledger.model import (
    BLACKLIST,
    SOURCE_DIMENSIONS,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
)
from nightledger.plans.control import advance_file_watermark, advance_watermark
from nightledger.plans.reports import write_findings_during_copy
from nightledger.sources.bank_data import HISTORY_TABLES, SCHEMAS, BankData
from nightledger.storage.warehouse import Load, Warehouse


def adopt_warehouse(
    warehouse: Warehouse, data: BankData, source_mark: datetime, file_mark: date
) -> None:
    """Import the existing tables and backfill their findings for reuse in later reports."""
    with warehouse.load() as load:
        import_tables = partial(adopt_tables, load, data, source_mark, file_mark)
        write_findings_during_copy(load, data.ledger(file_mark), import_tables)


def adopt_tables(
    load: Load, data: BankData, source_mark: datetime, file_mark: date
) -> None:
    """Import the history tables, facts and blacklist, which are complete up to the two watermarks.

    The facts are copied into daily partitions, so each nightly run reads only the days it needs.
    """
    adopt_histories(load, data, SOURCE_DIMENSIONS, source_mark)
    adopt_histories(load, data, [TERMINALS])
    copy_tasks = [
        partial(load.append, TRANSACTIONS, data.transactions()),
        partial(adopt_blacklist, load, data, through=file_mark),
    ]
    run_in_parallel(load.spark, copy_tasks)
    advance_file_watermark(load, file_mark)


def adopt_histories(
    load: Load,
    data: BankData,
    dimensions: Iterable[Dimension],
    watermark: datetime | None = None,
) -> None:
    """Attach history tables in place and advance each source to ``watermark``, if given."""
    for dimension in dimensions:
        table_name = HISTORY_TABLES[dimension]
        load.attach(dimension.history, data.path(table_name), SCHEMAS[table_name])
        if watermark is not None:
            advance_watermark(load, dimension.name, watermark)


def attach_transactions(load: Load, data: BankData) -> None:
    """Attach the existing transactions in place. Suitable for a one-off job that scans all days."""
    load.attach(
        TRANSACTIONS, data.path("card_transactions"), SCHEMAS["card_transactions"]
    )


def adopt_blacklist(load: Load, data: BankData, through: date = date.max) -> None:
    """Overwrite the blacklist with the entries from files dated on or before ``through``."""
    load.replace(BLACKLIST, data.blacklist(through))
