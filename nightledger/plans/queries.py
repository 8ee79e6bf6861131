"""Preconfigured entry points for the warehouse jobs.

Each one builds a scratch warehouse from the tables in ``data_dir``, runs one job, and returns the
job's stored output. The input tables are never modified.
"""

from dataclasses import astuple
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger import model
from nightledger.concurrency import run_in_parallel
from nightledger.defaults import (
    FILE_WATERMARK,
    INBOX_FOLDER,
    RUN_TIME,
    SOURCE_WATERMARK,
)
from nightledger.model import Dimension
from nightledger.operators.rows import distinct_days, create_small_df
from nightledger.plans import control, dimensions, feeds, reports
from nightledger.plans.adoption import (
    adopt_blacklist,
    adopt_histories,
    adopt_warehouse,
    attach_transactions,
)
from nightledger.plans.branches import ingest_branches, screen_branches
from nightledger.plans.drops import ingest_inbox
from nightledger.plans.migration import migrate_warehouse
from nightledger.plans.nightly import run_nightly
from nightledger.results import cast_effective_to_as_string, run_for_dimensions
from nightledger.sources.bank_data import BankData
from nightledger.sources.database import Database
from nightledger.sources.inbox import TableInbox
from nightledger.sources.transaction_feed import read_lines, write_lines
from nightledger.storage.scratch import scratch_folder, scratch_warehouse
from nightledger.storage.warehouse import Load, Warehouse


def nightly_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    source_mark: datetime = SOURCE_WATERMARK,
    file_mark: date = FILE_WATERMARK,
) -> DataFrame:
    """Merge the sources, ingest the inbox, and return the last day's cumulative report."""
    data = BankData(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    adopt_warehouse(warehouse, data, source_mark, file_mark)
    inbox = TableInbox.of_folder(data, INBOX_FOLDER)
    return run_nightly(spark, data.source, inbox, warehouse.root.location, run_time)


def warehouse_migration(
    spark: SparkSession,
    data_dir: str,
    *,
    source_mark: datetime = SOURCE_WATERMARK,
    file_mark: date = FILE_WATERMARK,
) -> DataFrame:
    """Migrate an existing warehouse to a new one and return control totals for reconciliation."""
    data = BankData(spark, data_dir)
    return migrate_warehouse(scratch_warehouse(spark), data, source_mark, file_mark)


def history_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three history tables after an initial load from full source extracts."""
    data = BankData(spark, data_dir)
    warehouse = scratch_warehouse(spark)

    def run_initial_load(dimension: Dimension) -> DataFrame:
        dimensions.initialize_history(warehouse, dimension, data.source(dimension))
        return cast_effective_to_as_string(warehouse.read(dimension.history))

    return run_for_dimensions(spark, model.SOURCE_DIMENSIONS, run_initial_load)


def account_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = SOURCE_WATERMARK,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return account history after merging changes since the watermark and any deletes."""
    return _merged_history(BankData(spark, data_dir), model.ACCOUNTS, mark, run_time)


def card_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = SOURCE_WATERMARK,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return card history after merging changes since the watermark and any deletes."""
    return _merged_history(BankData(spark, data_dir), model.CARDS, mark, run_time)


def client_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = SOURCE_WATERMARK,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Return client history after merging changes since the watermark and any deletes."""
    return _merged_history(BankData(spark, data_dir), model.CLIENTS, mark, run_time)


def client_history_resync(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return client history after a full source comparison, regardless of change timestamps."""
    data = BankData(spark, data_dir)
    warehouse = _warehouse_with_histories(data, model.CLIENTS)
    dimensions.resync_source(
        warehouse, model.CLIENTS, data.source(model.CLIENTS), run_time
    )
    return cast_effective_to_as_string(warehouse.read(model.CLIENTS.history))


def terminal_history_merge(
    spark: SparkSession, data_dir: str, *, mark: date = FILE_WATERMARK
) -> DataFrame:
    """Return terminal history after merging every daily snapshot later than the watermark."""
    data = BankData(spark, data_dir)
    warehouse = _warehouse_with_terminals(data, mark)
    feeds.load_terminal_files(warehouse, data.table("terminal_snapshots"))
    return cast_effective_to_as_string(warehouse.read(model.TERMINALS.history))


def history_interval_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make validity intervals contiguous in all four histories and return the changed end times."""
    warehouse = _warehouse_with_histories(BankData(spark, data_dir), *model.DIMENSIONS)

    def repair_intervals(dimension: Dimension) -> DataFrame:
        return dimensions.repair_history(warehouse, dimension).selectExpr(
            f"{dimension.key} AS entity_key",
            "effective_from",
            "deleted_flg",
            "CAST(stored_to AS string) AS old_to",
            "CAST(effective_to AS string) AS new_to",
        )

    return run_for_dimensions(spark, model.DIMENSIONS, repair_intervals)


def source_change_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = SOURCE_WATERMARK,
    database: Database | None = None,
) -> DataFrame:
    """Stage and return changes since the watermark, from ``database`` if set, else ``data_dir``."""
    source_reader = database or BankData(spark, data_dir)
    warehouse = scratch_warehouse(spark)

    def extract(dimension: Dimension) -> DataFrame:
        with warehouse.load() as load:
            dimensions.stage_source(
                load, dimension, source_reader.source(dimension), mark
            )
        return warehouse.read(dimension.staged_changes)

    return run_for_dimensions(spark, model.SOURCE_DIMENSIONS, extract)


def load_marks_advance(
    spark: SparkSession,
    data_dir: str,
    *,
    mark: datetime = SOURCE_WATERMARK,
    runs: int = 2,
) -> DataFrame:
    """Return the watermark updates of successive runs. Clients start without a watermark."""
    data = BankData(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    with warehouse.load() as load:
        for dimension in (model.ACCOUNTS, model.CARDS):
            control.advance_watermark(load, dimension.name, mark)

    def extract(load: Load, dimension: Dimension) -> tuple:
        watermark = control.read_watermark(load, dimension.name)
        update = dimensions.extract_changes(
            load, dimension, data.source(dimension), watermark
        )
        return dimension.name, *astuple(update)

    watermark_updates = []
    for run_no in range(1, runs + 1):
        # Reopen the warehouse for each run so that it sees only persisted watermarks.
        with Warehouse(spark, warehouse.root.location).load() as load:
            tasks = [
                partial(extract, load, dimension)
                for dimension in model.SOURCE_DIMENSIONS
            ]
            watermark_updates += [
                (run_no, *update) for update in run_in_parallel(spark, tasks)
            ]
    schema = (
        "run_no int, dimension string, old_mark timestamp_ntz, rows_extracted bigint, "
        "new_mark timestamp_ntz"
    )
    return create_small_df(spark, watermark_updates, schema)


def daily_drop_ingest(
    spark: SparkSession, data_dir: str, *, mark: date = FILE_WATERMARK
) -> DataFrame:
    """Ingest the inbox's complete days and return an audit row for each file loaded."""
    data = BankData(spark, data_dir)
    warehouse = _warehouse_with_terminals(data, mark)
    ingest_inbox(warehouse, TableInbox.of_folder(data, INBOX_FOLDER))
    return warehouse.read(model.FILE_AUDIT).drop("rows_skipped")


def branch_drop_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files from all branch folders and return the outcome of each day attempted."""
    files_df = BankData(spark, data_dir).table("landing_files")
    return ingest_branches(
        scratch_warehouse(spark), files_df.filter(files_df.folder != INBOX_FOLDER)
    )


def branch_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraud findings for branch transactions, using each card's bank-wide activity."""
    data = BankData(spark, data_dir)
    files_df = data.table("landing_files")
    warehouse = _warehouse_with_ledger(data)
    ingest_branches(warehouse, files_df.filter(files_df.folder != INBOX_FOLDER))
    return screen_branches(warehouse)


def transaction_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after appending the valid lines of every transaction text file."""
    feed_path = scratch_folder(spark, "feed").path("files")
    write_lines(BankData(spark, data_dir).table("transaction_lines"), feed_path)
    warehouse = scratch_warehouse(spark)
    feeds.load_transaction_files(warehouse, read_lines(spark, [feed_path]))
    return warehouse.read(model.TRANSACTIONS).drop("disputed")


def blacklist_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blacklist after appending the new entries from every blacklist file."""
    return _warehouse_with_blacklist_files(BankData(spark, data_dir)).read(
        model.BLACKLIST
    )


def blacklist_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each blacklist file's loaded rows and rows skipped for not matching the file date."""
    return (
        _warehouse_with_blacklist_files(BankData(spark, data_dir))
        .read(model.FILE_AUDIT)
        .drop("feed")
    )


def fraud_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings of all four fraud rules for every loaded day."""
    warehouse = _warehouse_with_all_days_pending(BankData(spark, data_dir))
    reports.report_pending_days(warehouse, cumulative=False)
    return warehouse.read(model.FINDINGS)


def fraud_report_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published report for every loaded day, each including all earlier findings."""
    warehouse = _warehouse_with_all_days_pending(BankData(spark, data_dir))
    reports.report_pending_days(warehouse)
    return warehouse.read(model.FRAUD_REPORT)


def fraud_report_resume(
    spark: SparkSession, data_dir: str, *, stop_after: date = date(2024, 3, 14)
) -> DataFrame:
    """Simulate a restart after an interrupted run and return a summary per report day.

    The first attempt completes the days through ``stop_after`` and leaves the next day written
    but still queued. The second resumes from persisted state alone and drains the queue.
    """
    warehouse = _warehouse_with_all_days_pending(BankData(spark, data_dir))
    pending_days = control.pending_days(warehouse)
    completed_days = [day for day in pending_days if day <= stop_after]
    written_days = pending_days[: len(completed_days) + 1]
    with warehouse.load() as load:
        reports.write_findings(load, written_days)
        reports.write_reports(load, written_days)
        control.clear_pending(load, completed_days)

    reopened_warehouse = Warehouse(spark, warehouse.root.location)
    reports.report_pending_days(reopened_warehouse)
    return reports.report_summary(reopened_warehouse)


def fraud_report_late_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings added or removed by rebuilding nightly results with late-arriving rows."""
    warehouse = _warehouse_with_all_days_pending(BankData(spark, data_dir))
    days = control.pending_days(warehouse)
    with warehouse.load() as load:
        reports.write_findings(load, days, as_delivered=True)
        control.clear_pending(load, days)
    return reports.rebuild_outdated_days(warehouse)


def _merged_history(
    data: BankData, dimension: Dimension, mark: datetime, run_time: datetime
) -> DataFrame:
    warehouse = _warehouse_with_histories(data, dimension, mark=mark)
    dimensions.merge_source(warehouse, dimension, data.source(dimension), run_time)
    return cast_effective_to_as_string(warehouse.read(dimension.history))


def _warehouse_with_histories(
    data: BankData, *seed_dimensions: Dimension, mark: datetime | None = None
) -> Warehouse:
    warehouse = scratch_warehouse(data.spark)
    with warehouse.load() as load:
        adopt_histories(load, data, seed_dimensions, mark)
    return warehouse


def _warehouse_with_terminals(data: BankData, file_mark: date) -> Warehouse:
    warehouse = scratch_warehouse(data.spark)
    with warehouse.load() as load:
        adopt_histories(load, data, [model.TERMINALS])
        control.advance_file_watermark(load, file_mark)
    return warehouse


def _warehouse_with_blacklist_files(data: BankData) -> Warehouse:
    warehouse = scratch_warehouse(data.spark)
    feeds.load_blacklist_files(warehouse, data.table("blacklist_drops"))
    return warehouse


def _warehouse_with_ledger(data: BankData) -> Warehouse:
    warehouse = scratch_warehouse(data.spark)
    with warehouse.load() as load:
        adopt_histories(load, data, model.DIMENSIONS)
        attach_transactions(load, data)
        adopt_blacklist(load, data)
    return warehouse


def _warehouse_with_all_days_pending(data: BankData) -> Warehouse:
    get_load_dates = partial(distinct_days, data.transactions(), "load_dt")
    warehouse, days = run_in_parallel(
        data.spark, [partial(_warehouse_with_ledger, data), get_load_dates]
    )
    with warehouse.load() as load:
        control.queue_reports(load, days)
    return warehouse
