"""Migrate an existing warehouse to a new one and reconcile the copy using control totals."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.functions.banking import sum_money
from nightledger.functions.clock import day_of
from nightledger.functions.versions import is_current
from nightledger.model import (
    BLACKLIST,
    DIMENSIONS,
    SOURCE_DIMENSIONS,
    TRANSACTIONS,
    Ledger,
)
from nightledger.operators.rows import distinct_days, union_all
from nightledger.plans.control import advance_file_watermark, advance_watermark
from nightledger.plans.dimensions import store_versions
from nightledger.plans.reports import write_findings_during_copy
from nightledger.sources.bank_data import BankData
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Load, Table, Warehouse

MIGRATION_TOTALS = Table("migration_totals")


class ControlTotalsMismatchError(RuntimeError):
    """Raised when the control totals of the migrated data do not match the source."""


def migrate_warehouse(
    warehouse: Warehouse, data: BankData, source_mark: datetime, file_mark: date
) -> DataFrame:
    """Copy the facts, the history tables and the blacklist through ``file_mark``, unchanged.

    Tables, watermarks and backfilled findings are committed atomically, and only if the control
    totals of the written data match the source. Nightly runs then no longer need the old tables.
    Returns the totals; rerunning a completed migration returns them again and writes nothing.
    """
    if warehouse.has(MIGRATION_TOTALS):
        return warehouse.read(MIGRATION_TOTALS)
    histories = {dimension.history: data.history(dimension) for dimension in DIMENSIONS}
    ledger = data.ledger(file_mark)
    facts = {TRANSACTIONS: ledger.transactions, BLACKLIST: ledger.blacklist}
    if existing_tables := [
        table.name for table in facts | histories if warehouse.has(table)
    ]:
        raise ValueError(
            f"the warehouse is not empty: it has {', '.join(existing_tables)}"
        )

    with warehouse.load() as load:
        load_dates = _copy_facts(load, ledger)
        # Blacklist files are cumulative, so the copied entries are much cheaper to read.
        ledger = replace(ledger, blacklist=load.read(BLACKLIST))
        finish_migration = partial(_copy_and_reconcile, load, facts, histories)
        write_findings_during_copy(load, ledger, finish_migration, load_dates)
        for dimension in SOURCE_DIMENSIONS:
            advance_watermark(load, dimension.name, source_mark)
        advance_file_watermark(load, file_mark)
    return warehouse.read(MIGRATION_TOTALS)


def control_totals(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute row and distinct key counts per table and day.

    Also includes the total amount for transactions and the current version count for histories.
    """

    def compute_totals(
        name: str, table: Table, date_col: str, key: str, *measures: Column
    ) -> DataFrame:
        group_cols = F.lit(name).alias("table_name"), day_of(date_col).alias(
            "business_dt"
        )
        counts = F.count("*").alias("row_count"), F.count_distinct(key).alias(
            "key_count"
        )
        return tables[table].groupBy(*group_cols).agg(*counts, *measures)

    amount = sum_money().alias("amount")
    version_count = F.count_if(is_current()).alias("current_versions")
    return union_all(
        [
            compute_totals(
                TRANSACTIONS.name, TRANSACTIONS, "trans_date", "trans_id", amount
            ),
            *(
                compute_totals(
                    d.name, d.history, "effective_from", d.key, version_count
                )
                for d in DIMENSIONS
            ),
            compute_totals(BLACKLIST.name, BLACKLIST, "entry_dt", "passport_num"),
        ]
    )


def _copy_facts(load: Load, ledger: Ledger) -> list[date]:
    """Copy the transactions and the blacklist, and return the distinct transaction load dates."""

    def copy_transactions(transactions: DataFrame) -> bool:
        return bool(load.append(TRANSACTIONS, transactions).days(TRANSACTIONS))

    tasks = [
        partial(
            distinct_days, ledger.transactions, "load_dt", during=copy_transactions
        ),
        partial(load.append, BLACKLIST, ledger.blacklist),
    ]
    return run_in_parallel(load.spark, tasks)[0]


def _copy_and_reconcile(
    load: Load, facts: dict[Table, DataFrame], histories: dict[Table, DataFrame]
) -> None:
    """Copy the history tables, then reconcile history and fact totals against the source."""
    tasks = [partial(materialize, control_totals(facts | histories), "totals")]
    tasks += [partial(store_versions, load, *table) for table in histories.items()]
    source_totals = run_in_parallel(load.spark, tasks)[0]
    targets = {table: load.read(table) for table in facts | histories}
    target_totals = load.append(MIGRATION_TOTALS, control_totals(targets)).read(
        MIGRATION_TOTALS
    )
    # Each side has one row per table and day, so matching totals occur exactly twice.
    occurrences = (
        target_totals.unionByName(source_totals).groupBy(*target_totals.columns).count()
    )
    if mismatch := occurrences.filter("count != 2").first():
        raise ControlTotalsMismatchError(
            f"{mismatch.table_name} differs on {mismatch.business_dt}"
        )
