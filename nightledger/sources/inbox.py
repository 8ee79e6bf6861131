"""Inbox readers for the daily feeds, backed by raw files or by tables of their rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.clock import on_days
from nightledger.functions.feeds import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
)
from nightledger.sources import workbooks
from nightledger.sources.bank_data import BankData
from nightledger.sources.landing import classify_files, list_files
from nightledger.sources.transaction_feed import read_lines
from nightledger.storage.scratch import materialize

log = logging.getLogger(__name__)

_GLOB_ESCAPES = {ord(character): "\\" + character for character in "\\*?[]{}"}


@dataclass(frozen=True)
class DailyFeeds:
    """The three feeds for a set of days. Every row includes its source file's ``file_dt``."""

    days: Sequence[date]
    lines: DataFrame
    blacklist: DataFrame
    terminals: DataFrame

    def only(self, days: Sequence[date]) -> "DailyFeeds":
        """Return the feeds filtered to ``days``."""
        date_filter = on_days("file_dt", days)
        feed_dfs = (self.lines, self.blacklist, self.terminals)
        return DailyFeeds(days, *(df.filter(date_filter) for df in feed_dfs))


class Inbox(Protocol):
    """A source of daily feed files awaiting ingestion."""

    def entries(self) -> DataFrame:
        """Return the file listing with columns ``folder``, ``file_name`` and ``is_file``."""

    def read(self, days: Sequence[date]) -> DailyFeeds:
        """Read the feeds for ``days``, stopping before the first unreadable day."""


@dataclass(frozen=True)
class FolderInbox:
    """An inbox backed by a folder of text files and workbooks, which are never moved or modified."""

    spark: SparkSession
    folder: str

    def entries(self) -> DataFrame:
        """List the files in the folder."""
        return list_files(self.spark, self.folder).drop("content")

    def read(self, days: Sequence[date]) -> DailyFeeds:
        """Read only the three chosen files for each of ``days``."""
        chosen_df = classify_files(self.entries()).filter("status = 'chosen'")
        files = chosen_df.filter(on_days("file_dt", days)).collect()
        text_paths = [
            self._path(f.file_name) for f in files if f.feed == TRANSACTIONS_FEED
        ]
        workbook_paths = [
            self._path(f.file_name) for f in files if f.feed != TRANSACTIONS_FEED
        ]
        workbook_files_df = classify_files(
            list_files(self.spark, *workbook_paths)
        ).drop("status")
        decoded_df = materialize(
            workbooks.decode_workbooks(workbook_files_df), "workbooks"
        )

        # A corrupt snapshot must not be treated as empty, since that would delete every terminal.
        first_corrupt = (
            workbooks.unreadable_workbooks(decoded_df).orderBy("file_dt").first()
        )
        if first_corrupt:
            log.error(
                "Stopping at the unreadable %s: %s",
                first_corrupt.file_name,
                first_corrupt.problem,
            )
            days = [day for day in days if day < first_corrupt.file_dt]
        return DailyFeeds(
            days,
            read_lines(self.spark, text_paths),
            workbooks.blacklist_rows(
                decoded_df.filter(F.col("feed") == BLACKLIST_FEED)
            ),
            workbooks.terminal_rows(decoded_df.filter(F.col("feed") == TERMINALS_FEED)),
        ).only(days)

    def _path(self, file_name: str) -> str:
        return f"{self.folder}/{file_name.translate(_GLOB_ESCAPES)}"


@dataclass(frozen=True)
class TableInbox:
    """An inbox whose file listing and feed rows are already stored in tables."""

    data: BankData
    listing: DataFrame

    @classmethod
    def of_folder(cls, data: BankData, folder: str) -> "TableInbox":
        """Create an inbox for one folder in the ``landing_files`` table."""
        files_df = data.table("landing_files")
        return cls(data, files_df.filter(F.col("folder") == folder).drop("content"))

    def entries(self) -> DataFrame:
        """Return the stored file listing."""
        return self.listing

    def read(self, days: Sequence[date]) -> DailyFeeds:
        """Read the stored feed rows for ``days``."""
        table_names = ("transaction_lines", "blacklist_drops", "terminal_snapshots")
        return DailyFeeds(days, *map(self.data.table, table_names)).only(days)
