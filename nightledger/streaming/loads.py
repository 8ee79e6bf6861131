"""Micro-batch steps for the warehouse loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.banking import MONEY_TOTAL_TYPE, sum_money
from nightledger.model import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from nightledger.operators.rows import distinct_days, union_all
from nightledger.operators.skew import null_safe_anti_join
from nightledger.plans import feeds
from nightledger.sources.transaction_feed import check_lines
from nightledger.storage.warehouse import Load, Table

FILE_TOTALS = Table(
    "file_totals",
    f"file_dt date, loaded bigint, rejected bigint, skipped bigint, amount {MONEY_TOTAL_TYPE}",
)
DEDUPLICATED_TRANSACTIONS = Table(
    "first_copies", TRANSACTION_SCHEMA, by_day="trans_date"
)


def ingest_lines(load: Load, lines: DataFrame) -> None:
    """Append a batch of transaction lines and update the running totals for each file date."""
    facts, rejects = feeds.store_lines(load, lines)
    partial_totals = [
        load.read(FILE_TOTALS),
        facts.selectExpr("load_dt AS file_dt", "1 AS loaded", "amt AS amount"),
        rejects.selectExpr("file_dt", "1 AS rejected"),
        check_lines(lines).filter("skipped").selectExpr("file_dt", "1 AS skipped"),
    ]
    counts = (
        F.expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in ("loaded", "rejected", "skipped")
    )
    totals = (
        union_all(partial_totals)
        .groupBy("file_dt")
        .agg(*counts, sum_money("amount").alias("amount"))
    )
    load.replace(FILE_TOTALS, totals)


def keep_first_copies(load: Load, batch: DataFrame) -> None:
    """Deduplicate the batch and append the transactions that are not already stored.

    Duplicates share a date, so only the batch's partitions and the null partition are read.
    """
    incoming = batch.select(*TRANSACTION_COLUMNS)
    existing = load.read(
        DEDUPLICATED_TRANSACTIONS, [*distinct_days(incoming, "trans_date"), None]
    )
    load.append(
        DEDUPLICATED_TRANSACTIONS, null_safe_anti_join(incoming.distinct(), existing)
    )


def merge_terminal_snapshots(load: Load, batch: DataFrame) -> None:
    """Merge a batch of full daily snapshots into terminal history."""
    if days := feeds.days_after_file_watermark(load, batch):
        feeds.fold_terminal_snapshots(load, batch, days)
