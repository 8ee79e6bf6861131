"""Read bank tables from a folder of ``<name>.parquet`` datasets or a populated warehouse."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nightledger.model import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINAL_SCHEMA,
    TERMINALS,
    TRANSACTIONS,
    VERSION_SCHEMA,
    Dimension,
    Ledger,
)
from nightledger.sources.blacklist import blacklist_entries
from nightledger.storage.warehouse import Warehouse

_AUDIT_TIMESTAMP_SCHEMA = "create_dt timestamp_ntz, update_dt timestamp_ntz"
_CLIENT_SCHEMA = (
    "client_id string, last_name string, first_name string, patronymic string, "
    "date_of_birth date, passport_num string, passport_valid_to date, phone string"
)

SCHEMAS = {
    "bank_accounts": f"account string, valid_to date, client string, {_AUDIT_TIMESTAMP_SCHEMA}",
    "bank_cards": f"card_num string, account string, {_AUDIT_TIMESTAMP_SCHEMA}",
    "bank_clients": f"{_CLIENT_SCHEMA}, {_AUDIT_TIMESTAMP_SCHEMA}",
    "account_hist": f"account_num string, valid_to date, client string, {VERSION_SCHEMA}",
    "card_hist": f"card_num string, account_num string, {VERSION_SCHEMA}",
    "client_hist": f"{_CLIENT_SCHEMA}, {VERSION_SCHEMA}",
    "terminal_hist": TERMINALS.history.columns,
    "card_transactions": TRANSACTIONS.columns,
    "landing_files": "folder string, file_name string, is_file boolean, content binary",
    "transaction_lines": "line_id bigint, file_dt date, line string",
    "terminal_snapshots": f"file_dt date, {TERMINAL_SCHEMA}",
    "blacklist_drops": "file_dt date, entry_ts timestamp_ntz, passport_num string",
}
HISTORY_TABLES = {
    ACCOUNTS: "account_hist",
    CARDS: "card_hist",
    CLIENTS: "client_hist",
    TERMINALS: "terminal_hist",
}


@dataclass(frozen=True)
class BankData:
    """Lazy reader for source tables, warehouse tables and daily files, using explicit schemas.

    If the folder is a warehouse, its histories, transactions and blacklist are read instead.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table declared in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def source(self, dimension: Dimension) -> DataFrame:
        """Read a dimension's source table, which holds only current state."""
        return self.table(f"bank_{dimension.name}")

    def history(self, dimension: Dimension) -> DataFrame:
        """Read a dimension's SCD Type 2 history."""
        if self._warehouse.has(dimension.history):
            return self._warehouse.read(dimension.history)
        return self.table(HISTORY_TABLES[dimension])

    def owner_histories(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the card, account and client histories."""
        return self.history(CARDS), self.history(ACCOUNTS), self.history(CLIENTS)

    def transactions(self) -> DataFrame:
        """Read the stored card transactions."""
        if self._warehouse.has(TRANSACTIONS):
            return self._warehouse.read(TRANSACTIONS)
        return self.table("card_transactions")

    def blacklist(self, through: date = date.max) -> DataFrame:
        """Read the blacklist entries added on or before ``through``."""
        if self._warehouse.has(BLACKLIST):
            entries_df = self._warehouse.read(BLACKLIST)
        else:
            entries_df = blacklist_entries(self.table("blacklist_drops"))
        return entries_df.filter(f"entry_dt <= DATE '{through}'")

    def ledger(self, blacklist_cutoff: date = date.max) -> Ledger:
        """Read all input tables for the fraud rules."""
        history_dfs = *self.owner_histories(), self.history(TERMINALS)
        return Ledger(
            self.transactions(), *history_dfs, self.blacklist(blacklist_cutoff)
        )

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)
