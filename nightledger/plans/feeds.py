"""Load the three daily feeds into the warehouse.

The ``append_`` and ``fold_`` steps run inside a load that the caller commits, and return their
audit rows. The ``load_`` functions are standalone jobs for a single feed.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.functions.clock import day_array, day_of, on_days
from nightledger.functions.feeds import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
    is_new_listing,
)
from nightledger.model import (
    BLACKLIST,
    FILE_AUDIT,
    REJECTED_LINES,
    TERMINALS,
    TRANSACTIONS,
)
from nightledger.operators.rows import distinct_days, union_all
from nightledger.operators.scd import merge_daily_snapshots
from nightledger.plans.control import advance_file_watermark, read_file_watermark
from nightledger.plans.dimensions import store_versions
from nightledger.sources.blacklist import blacklist_entries
from nightledger.sources.transaction_feed import (
    check_lines,
    rejected_lines,
    valid_transactions,
)
from nightledger.sources.workbooks import TERMINAL_LAYOUT
from nightledger.storage.warehouse import Load, Snapshot, Warehouse

_AUDIT_COUNTS = ("rows_read", "rows_written", "rows_skipped")


def as_facts(transactions: DataFrame) -> DataFrame:
    """Conform new, as yet undisputed transactions to the fact schema with a null ``disputed``."""
    return transactions.withColumn("disputed", F.expr("CAST(NULL AS boolean)"))


def store_lines(load: Load, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append valid lines to the fact table, quarantine invalid ones and return both as written."""
    validated = check_lines(lines)
    facts, rejects = run_in_parallel(
        load.spark,
        [
            partial(load.append, TRANSACTIONS, as_facts(valid_transactions(validated))),
            partial(load.append, REJECTED_LINES, rejected_lines(validated)),
        ],
    )
    return facts.read(TRANSACTIONS), rejects.read(REJECTED_LINES)


def append_transactions(load: Load, lines: DataFrame) -> DataFrame:
    """Write the lines of transaction files. ``rows_read`` excludes headers and empty lines."""
    facts, rejects = store_lines(load, lines)
    return _build_audit_rows(
        TRANSACTIONS_FEED,
        facts.selectExpr("load_dt", "1 AS rows_read", "1 AS rows_written"),
        rejects.selectExpr("file_dt AS load_dt", "1 AS rows_read", "1 AS rows_skipped"),
    )


def append_blacklist(load: Load, file_rows: DataFrame) -> DataFrame:
    """Append each file's new entries to the blacklist and skip its other rows."""
    load.append(BLACKLIST, blacklist_entries(file_rows))
    flagged = file_rows.withColumn("is_new", is_new_listing().cast("int"))
    return _build_audit_rows(
        BLACKLIST_FEED,
        flagged.selectExpr(
            "file_dt AS load_dt",
            "1 AS rows_read",
            "is_new AS rows_written",
            "1 - is_new AS rows_skipped",
        ),
    )


def fold_terminal_snapshots(
    load: Load, file_rows: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Merge the snapshots for ``days`` into terminal history and advance the file watermark.

    Rows with a null ID are quarantined. ``rows_written`` counts the versions added for each day.
    """
    rows = file_rows.filter(on_days("file_dt", days)).select(
        "file_dt", *TERMINAL_LAYOUT
    )
    snapshots = rows.filter("terminal_id IS NOT NULL").withColumnRenamed(
        "file_dt", "snapshot_dt"
    )
    previous_history = load.read(TERMINALS.history)

    def merge() -> None:
        open_versions = load.read_unsettled(TERMINALS.history)
        merged = merge_daily_snapshots(open_versions, snapshots, [TERMINALS.key], days)
        store_versions(load, TERMINALS.history, merged)

    quarantine = partial(
        load.append, TERMINALS.quarantine, rows.filter("terminal_id IS NULL")
    )
    run_in_parallel(load.spark, [merge, quarantine])
    advance_file_watermark(load, max(days))

    def get_count_deltas(history: DataFrame, sign: int) -> DataFrame:
        versions = history.filter(on_days("effective_from", days))
        return versions.select(day_of("effective_from"), F.lit(sign)).toDF(
            "load_dt", "rows_written"
        )

    return _build_audit_rows(
        TERMINALS_FEED,
        rows.selectExpr(
            "file_dt AS load_dt",
            "1 AS rows_read",
            "int(terminal_id IS NULL) AS rows_skipped",
        ),
        get_count_deltas(load.read(TERMINALS.history), 1),
        get_count_deltas(previous_history, -1),
    )


def record_audit(
    load: Load, audits: Sequence[DataFrame], days: Sequence[date] = ()
) -> None:
    """Append one audit row per file. Each day in ``days`` gets a row for all three feeds."""
    feeds = F.lit([TRANSACTIONS_FEED, BLACKLIST_FEED, TERMINALS_FEED])
    expected = (
        load.spark.sql("SELECT 1")
        .select(F.explode(day_array(days)).alias("load_dt"))
        .withColumn("feed", F.explode(feeds))
    )
    totals = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _AUDIT_COUNTS)
    load.append(
        FILE_AUDIT,
        union_all([*audits, expected]).groupBy("load_dt", "feed").agg(*totals),
    )


def load_transaction_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load the transaction files for days that have not been loaded yet."""
    with warehouse.load() as load:
        record_audit(
            load,
            [
                append_transactions(
                    load, _filter_unloaded_rows(load, TRANSACTIONS_FEED, lines)
                )
            ],
        )


def load_blacklist_files(warehouse: Warehouse, file_rows: DataFrame) -> None:
    """Load the blacklist files for days that have not been loaded yet."""
    with warehouse.load() as load:
        record_audit(
            load,
            [
                append_blacklist(
                    load, _filter_unloaded_rows(load, BLACKLIST_FEED, file_rows)
                )
            ],
        )


def load_terminal_files(warehouse: Warehouse, file_rows: DataFrame) -> None:
    """Merge every terminal snapshot after the file watermark, regardless of the other feeds."""
    with warehouse.load() as load:
        if days := days_after_file_watermark(load, file_rows):
            record_audit(load, [fold_terminal_snapshots(load, file_rows, days)])


def days_after_file_watermark(snapshot: Snapshot, file_rows: DataFrame) -> list[date]:
    """Return the file dates in ``file_rows`` after the file watermark, or all if it is unset."""
    watermark = read_file_watermark(snapshot)
    return [
        day
        for day in distinct_days(file_rows, "file_dt")
        if watermark is None or day > watermark
    ]


def _build_audit_rows(feed: str, *row_counts: DataFrame) -> DataFrame:
    return union_all(row_counts).withColumn("feed", F.lit(feed))


def _filter_unloaded_rows(
    snapshot: Snapshot, feed: str, file_rows: DataFrame
) -> DataFrame:
    if not snapshot.has(FILE_AUDIT):
        return file_rows
    loaded_days = distinct_days(
        snapshot.read(FILE_AUDIT).filter(F.col("feed") == feed), "load_dt"
    )
    return file_rows.filter(~on_days("file_dt", loaded_days))
