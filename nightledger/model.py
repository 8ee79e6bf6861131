"""The warehouse data model: dimensions, table definitions and fraud rule inputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from nightledger.storage.warehouse import Table

TRANSACTION_COLUMNS = (
    "trans_id",
    "trans_date",
    "card_num",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
)
FINDING_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type", "report_dt")

TRANSACTION_SCHEMA = (
    "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, "
    "amt decimal(18,2), oper_result string, terminal string"
)
FINDING_SCHEMA = (
    "event_dt timestamp_ntz, passport string, fio string, phone string, "
    "event_type smallint, report_dt date"
)
TERMINAL_SCHEMA = "terminal_id string, terminal_type string, terminal_city string, terminal_address string"
VERSION_SCHEMA = (
    "effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg string"
)


@dataclass(frozen=True)
class Dimension:
    """A slowly changing dimension (SCD Type 2). Any source table can be modelled as one.

    ``key`` is the history table's key column, and ``renames`` maps source columns to history
    columns. If ``attributes`` is omitted, the history schema is derived from the source.
    """

    name: str
    key: str
    renames: Mapping[str, str] = field(default_factory=dict, hash=False)
    attributes: str | None = None

    @property
    def source_key(self) -> str:
        """The name of the key column in the source table."""
        return next(
            (old for old, new in self.renames.items() if new == self.key), self.key
        )

    @property
    def history(self) -> Table:
        """The history table, with one row per version."""
        schema = f"{self.attributes}, {VERSION_SCHEMA}" if self.attributes else None
        return Table(f"{self.name}_history", schema)

    @property
    def staged_changes(self) -> Table:
        """The staging table for changed rows from the latest extract."""
        return Table(f"{self.name}_staged_changes")

    @property
    def staged_keys(self) -> Table:
        """The staging table for all source keys as of the latest extract."""
        return Table(f"{self.name}_staged_keys")

    @property
    def quarantine(self) -> Table:
        """The quarantine table for incoming rows with a missing key."""
        return Table(f"{self.name}_quarantine")


ACCOUNTS = Dimension("accounts", "account_num", {"account": "account_num"})
CARDS = Dimension("cards", "card_num", {"account": "account_num"})
CLIENTS = Dimension("clients", "client_id")
TERMINALS = Dimension("terminals", "terminal_id", attributes=TERMINAL_SCHEMA)

SOURCE_DIMENSIONS = (ACCOUNTS, CARDS, CLIENTS)
DIMENSIONS = (*SOURCE_DIMENSIONS, TERMINALS)

TRANSACTIONS = Table(
    "transactions",
    f"{TRANSACTION_SCHEMA}, load_dt date, disputed boolean",
    by_day="trans_date",
)
REJECTED_LINES = Table(
    "rejected_lines", "file_dt date, reason string, line string", by_day="file_dt"
)
BLACKLIST = Table("passport_blacklist", "passport_num string, entry_dt date")
FILE_AUDIT = Table(
    "file_audit",
    "load_dt date, feed string, rows_read bigint, rows_written bigint, rows_skipped bigint",
)
FINDINGS = Table("findings", FINDING_SCHEMA, by_day="report_dt")
FRAUD_REPORT = Table("fraud_report", FINDING_SCHEMA, by_day="report_dt")


@dataclass(frozen=True)
class Ledger:
    """Fraud rule inputs: transaction facts, four dimension histories and the blacklist."""

    transactions: DataFrame
    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
