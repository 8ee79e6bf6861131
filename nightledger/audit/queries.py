"""Built-in data-quality queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.audit import facts, feeds, lengths, sources
from nightledger.defaults import INBOX_FOLDER, SOURCE_WATERMARK
from nightledger.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Dimension,
)
from nightledger.results import run_for_dimensions
from nightledger.sources.bank_data import BankData
from nightledger.sources.changes import changed_rows, present_keys

# Maps each child dimension to its (foreign key column, parent dimension).
_FOREIGN_KEYS = {CARDS: ("account_num", ACCOUNTS), ACCOUNTS: ("client", CLIENTS)}


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid source keys, timestamps and foreign keys that would corrupt history."""
    data = BankData(spark, data_dir)

    def audit(dimension: Dimension) -> DataFrame:
        parent_keys = None
        if dimension in _FOREIGN_KEYS:
            foreign_key, parent = _FOREIGN_KEYS[dimension]
            parent_keys = present_keys(data.source(parent), parent).toDF(foreign_key)
        return sources.find_key_violations(
            _read_full_extract(data, dimension), dimension.key, parent_keys
        )

    return run_for_dimensions(spark, SOURCE_DIMENSIONS, audit)


def source_history_reconciliation(
    spark: SparkSession, data_dir: str, *, watermark: datetime = SOURCE_WATERMARK
) -> DataFrame:
    """Find keys that differ between source and history, flagging any the next merge would miss."""
    data = BankData(spark, data_dir)

    def reconcile(dimension: Dimension) -> DataFrame:
        extract = _read_full_extract(data, dimension)
        history = data.history(dimension)
        return sources.reconcile_with_history(
            extract, history, dimension.key, watermark
        )

    return run_for_dimensions(spark, SOURCE_DIMENSIONS, reconcile)


def duplicate_client_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate clients by exact match on birth date and fuzzy match on name."""
    return sources.find_likely_duplicate_clients(
        _read_full_extract(BankData(spark, data_dir), CLIENTS)
    )


def terminal_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals added, removed or changed between consecutive snapshots."""
    return feeds.diff_snapshots(BankData(spark, data_dir).table("terminal_snapshots"))


def lost_blacklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passports in blacklist files that the daily load always skips, with holder counts."""
    data = BankData(spark, data_dir)
    return feeds.find_skipped_passports(
        data.table("blacklist_drops"), data.history(CLIENTS)
    )


def workbook_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that exceed the column width, per workbook and text column."""
    data = BankData(spark, data_dir)
    terminals, blacklist = (
        data.table(name).withColumn("folder", F.lit(INBOX_FOLDER))
        for name in ("terminal_snapshots", "blacklist_drops")
    )
    branch_files = data.table("landing_files").filter(F.col("folder") != INBOX_FOLDER)
    return lengths.audit_column_lengths(terminals, blacklist).union(
        lengths.audit_workbooks(branch_files)
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids, distinguishing exact duplicates from conflicts."""
    return facts.find_duplicate_ids(BankData(spark, data_dir).transactions())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's transactions that arrived too late for that day's report."""
    return facts.summarize_arrival_lags(BankData(spark, data_dir).transactions())


def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load date whose values cause fraud rules to skip or misclassify them."""
    data = BankData(spark, data_dir)
    return facts.count_blind_spots(data.transactions(), data.history(TERMINALS))


def _read_full_extract(data: BankData, dimension: Dimension) -> DataFrame:
    return changed_rows(data.source(dimension), dimension)
