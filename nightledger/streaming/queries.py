"""Predefined backfill queries for the streaming jobs.

Each query replays stored rows as a file stream into a new temporary warehouse, restarting the job
between batches. It returns the result table once all batches have been processed.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightledger.defaults import (
    FILE_WATERMARK,
    INBOX_FOLDER,
    RUN_TIME,
    SOURCE_WATERMARK,
)
from nightledger.fraud.ownership import OwnershipChain
from nightledger.functions.feeds import parse_file_date
from nightledger.model import FINDINGS, TERMINALS
from nightledger.plans.adoption import adopt_tables
from nightledger.results import cast_effective_to_as_string
from nightledger.sources.bank_data import BankData
from nightledger.sources.inbox import TableInbox
from nightledger.storage.scratch import scratch_warehouse
from nightledger.storage.warehouse import Table
from nightledger.streaming import activity, alerts, loads
from nightledger.streaming.live import keep_warehouse_live
from nightledger.streaming.replay import replay_days, replay_lines
from nightledger.streaming.runner import BatchStep, follow


def stream_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files exactly once as they arrive and return running totals per file."""
    warehouse = scratch_warehouse(spark)
    job = partial(
        follow, warehouse=warehouse, name="transaction_files", step=loads.ingest_lines
    )
    replay_lines(BankData(spark, data_dir).table("transaction_lines"), job)
    return warehouse.read(loads.FILE_TOTALS)


def stream_transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first occurrence however late its duplicates arrive."""
    transactions = BankData(spark, data_dir).transactions()
    return _backfill(
        transactions,
        "load_dt",
        loads.keep_first_copies,
        loads.DEDUPLICATED_TRANSACTIONS,
    )


def stream_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the terminal history from scratch using a stream of daily snapshots."""
    snapshots = BankData(spark, data_dir).table("terminal_snapshots")
    history = _backfill(
        snapshots, "file_dt", loads.merge_terminal_snapshots, TERMINALS.history
    )
    return cast_effective_to_as_string(history)


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate passport and account alerts as transactions arrive."""
    data = BankData(spark, data_dir)
    step = alerts.document_alerts(
        OwnershipChain.of(*data.owner_histories()), data.blacklist()
    )
    return _backfill(data.transactions(), "load_dt", step, alerts.DOCUMENT_ALERTS)


def stream_multi_city_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-city (rule 3) alerts, including those triggered by late-arriving rows."""
    data = BankData(spark, data_dir)
    step = alerts.multi_city_alerts(data.history(TERMINALS))
    return _backfill(data.transactions(), "load_dt", step, alerts.MULTI_CITY_ALERTS)


def stream_amount_probing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amount-probing (rule 4) alerts, excluding those invalidated by late-arriving rows."""
    transactions = BankData(spark, data_dir).transactions()
    return _backfill(
        transactions, "load_dt", alerts.probing_alerts(), alerts.PROBING_ALERTS
    )


def stream_terminal_decline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which a terminal's decline rate is at least 50%."""
    transactions = BankData(spark, data_dir).transactions()
    return _backfill(
        transactions, "load_dt", activity.decline_spikes(), activity.DECLINE_SPIKES
    )


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's transactions, splitting on inactivity gaps of over 20 minutes."""
    transactions = BankData(spark, data_dir).transactions()
    return _backfill(
        transactions, "load_dt", activity.card_sessions(), activity.CARD_SESSIONS
    )


def stream_live_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    source_mark: datetime = SOURCE_WATERMARK,
    file_mark: date = FILE_WATERMARK,
) -> DataFrame:
    """Stream inbox files into the warehouse and return the findings for the days it loads."""
    data = BankData(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    with warehouse.load() as load:
        adopt_tables(load, data, source_mark, file_mark)
    job = partial(
        keep_warehouse_live,
        warehouse=warehouse,
        source=data.source,
        inbox_of=partial(TableInbox, data),
        clock=lambda: run_time,
    )
    replay_days(
        TableInbox.of_folder(data, INBOX_FOLDER).entries(),
        parse_file_date("file_name"),
        job,
    )
    return warehouse.read(FINDINGS)


def _backfill(
    df: DataFrame, date_col: str, step: BatchStep, result_table: Table
) -> DataFrame:
    warehouse = scratch_warehouse(df.sparkSession)
    replay_days(
        df,
        date_col,
        partial(follow, warehouse=warehouse, name=result_table.name, step=step),
    )
    return warehouse.read(result_table)
