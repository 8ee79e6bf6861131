"""Predefined queries over the landing folders and their files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightledger.defaults import FILE_WATERMARK, INBOX_FOLDER
from nightledger.functions.feeds import BLACKLIST_FEED, TERMINALS_FEED
from nightledger.sources import workbooks
from nightledger.sources.bank_data import BankData
from nightledger.sources.faults import find_file_errors
from nightledger.sources.landing import classify_files, check_day_readiness
from nightledger.sources.transaction_feed import check_lines, rejected_lines
from nightledger.storage.scratch import materialize, scratch_folder

_SHEET_ROW_KEY = ("folder", "file_name", "row_no")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing entry with its feed, date and status (chosen, shadowed or ignored)."""
    manifest = classify_files(BankData(spark, data_dir).table("landing_files"))
    return manifest.select("folder", "file_name", "feed", "file_dt", "status")


def drop_day_gate(
    spark: SparkSession, data_dir: str, *, watermark: date = FILE_WATERMARK
) -> DataFrame:
    """Return readiness per landing folder and day, with the load order or blocking reason."""
    return check_day_readiness(file_manifest(spark, data_dir), watermark)


def transaction_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction lines that fail validation, with a rejection reason for the sender."""
    lines = BankData(spark, data_dir).table("transaction_lines")
    return rejected_lines(check_lines(lines), "line_id")


def terminal_workbook_scan(
    spark: SparkSession, data_dir: str, *, unreadable_path: str | None = None
) -> DataFrame:
    """Read all terminal workbooks, writing a list of unreadable files to ``unreadable_path``."""
    df = workbooks.terminal_rows(
        _scan_workbooks(spark, data_dir, TERMINALS_FEED, unreadable_path)
    )
    return df.select(*_SHEET_ROW_KEY, *workbooks.TERMINAL_LAYOUT)


def blacklist_workbook_scan(
    spark: SparkSession, data_dir: str, *, unreadable_path: str | None = None
) -> DataFrame:
    """Read all blacklist workbooks, writing a list of unreadable files to ``unreadable_path``."""
    df = workbooks.blacklist_rows(
        _scan_workbooks(spark, data_dir, BLACKLIST_FEED, unreadable_path)
    )
    return df.select(*_SHEET_ROW_KEY, "entry_ts", "passport_num", "is_new")


def branch_file_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines and unreadable files that block each branch's daily loads."""
    files = BankData(spark, data_dir).table("landing_files")
    return find_file_errors(files.filter(files.folder != INBOX_FOLDER))


def _scan_workbooks(
    spark: SparkSession, data_dir: str, feed: str, unreadable_path: str | None
) -> DataFrame:
    files = workbooks.filter_feed_workbooks(
        BankData(spark, data_dir).table("landing_files"), feed
    )
    decoded = materialize(
        workbooks.decode_workbooks(files.drop("is_file")), "workbooks"
    )
    side_output = unreadable_path or scratch_folder(spark, "unreadable").path(feed)
    workbooks.unreadable_workbooks(decoded).write.parquet(side_output)
    return decoded
