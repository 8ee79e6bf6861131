"""Ingest multiple branch folders in one batch, directly from binary file contents.

Each folder is logically a separate warehouse, but all are processed by the same few Spark jobs and
share tables keyed by ``folder``. Validation is stricter than for the inbox: one invalid line or
unreadable file fails the whole day and blocks that folder's later days.
"""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.fraud.report import findings
from nightledger.functions.banking import sum_money
from nightledger.functions.feeds import (
    BLACKLIST_FEED,
    TERMINALS_FEED,
    TRANSACTIONS_FEED,
)
from nightledger.model import (
    BLACKLIST,
    FINDING_SCHEMA,
    TERMINAL_SCHEMA,
    TERMINALS,
    TRANSACTION_SCHEMA,
)
from nightledger.operators.rows import distinct_days, union_all
from nightledger.operators.scd import merge_daily_snapshots
from nightledger.operators.skew import skew_join
from nightledger.plans.dimensions import store_versions
from nightledger.plans.notices import BRANCH_NOTICES, write_notices
from nightledger.plans.reports import required_fact_days, read_ledger
from nightledger.sources import workbooks
from nightledger.sources.landing import classify_files, check_day_readiness
from nightledger.sources.transaction_feed import (
    check_lines,
    split_text_files,
    valid_transactions,
)
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Load, Table, Warehouse

BRANCH_TRANSACTIONS = Table(
    "branch_transactions",
    f"folder string, {TRANSACTION_SCHEMA}, load_dt date",
    by_day="trans_date",
)
BRANCH_BLACKLIST = Table("branch_blacklist", f"folder string, {BLACKLIST.columns}")
BRANCH_TERMINALS = Table(
    "branch_terminals_history", f"folder string, {TERMINALS.history.columns}"
)
BRANCH_QUARANTINE = Table(
    "branch_terminals_quarantine", f"folder string, file_dt date, {TERMINAL_SCHEMA}"
)
BRANCH_MARKS = Table("branch_marks", "folder string, mark date")
BRANCH_DAYS = Table("branch_days", "folder string, file_dt date")
BRANCH_FINDINGS = Table(
    "branch_findings", f"folder string, {FINDING_SCHEMA}", by_day="report_dt"
)

_FOLDER_DAY = ["folder", "file_dt"]


def ingest_branches(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load each folder's complete days after its watermark and return one row per attempted day.

    A failed day writes nothing and is retried on the next run. Failed and blocked days are
    listed in ``BRANCH_NOTICES``, stored alongside the warehouse.
    """
    with warehouse.load() as load:
        watermarks = load.read(BRANCH_MARKS)
        manifest = classify_files(files.drop("content"))
        readiness = check_day_readiness(manifest, mark=None).join(
            watermarks, "folder", "left"
        )
        pending = readiness.filter("mark IS NULL OR file_dt > mark")
        candidates = materialize(
            _candidate_files(files, manifest, pending), "branch-files"
        )
        is_text = F.col("feed") == TRANSACTIONS_FEED
        lines = check_lines(split_text_files(candidates.filter(is_text)))
        sheets = materialize(
            workbooks.decode_workbooks(candidates.filter(~is_text)), "workbooks"
        )

        invalid_lines = lines.filter("line IS NULL OR reason IS NOT NULL")
        errors = [invalid_lines, workbooks.unreadable_workbooks(sheets)]
        attempted = materialize(_get_attempted_days(candidates, errors), "branch-days")
        loaded = attempted.filter("status = 'loaded'").select(*_FOLDER_DAY)
        accepted_lines, accepted_sheets = (
            skew_join(df, loaded, _FOLDER_DAY, "left_semi") for df in (lines, sheets)
        )
        new_watermarks = (
            watermarks.union(loaded).groupBy("folder").agg(F.expr("max(mark) AS mark"))
        )
        write_metrics = run_in_parallel(
            load.spark,
            [
                partial(_write_transactions, load, accepted_lines),
                partial(_write_blacklist, load, accepted_sheets),
                partial(_write_terminals, load, accepted_sheets, loaded),
                partial(load.replace, BRANCH_MARKS, new_watermarks),
                partial(load.append, BRANCH_DAYS, loaded),
                partial(
                    write_notices,
                    warehouse,
                    BRANCH_NOTICES,
                    manifest,
                    _get_held_days(pending, attempted),
                ),
            ],
        )[:3]
    return (
        union_all([attempted.withColumnRenamed("file_dt", "load_dt"), *write_metrics])
        .groupBy("folder", "load_dt")
        .agg(
            F.expr("max(status) AS status"),
            F.expr("count(transaction) AS transactions"),
            sum_money().alias("amount"),
            F.expr("count(entry) AS blacklist_entries"),
            F.expr("count(version) AS terminal_versions"),
        )
        .filter("status IS NOT NULL")
    )


def screen_branches(warehouse: Warehouse, start_date: date = date.min) -> DataFrame:
    """Run fraud checks on branch transactions from ``start_date``, overwriting those days' findings.

    A transaction is reported only if its day has been loaded for its own folder. Cards are tracked
    across all branches and the central facts, and all blacklists apply, but terminal IDs are scoped
    to their folder. Returns the findings written.
    """
    with warehouse.load() as load:
        loaded = load.read(BRANCH_DAYS).withColumnRenamed("file_dt", "report_dt")
        days = [day for day in distinct_days(loaded, "report_dt") if day >= start_date]
        central = read_ledger(load, days)
        transactions = [
            central.transactions,
            load.read(BRANCH_TRANSACTIONS, required_fact_days(days)),
        ]
        combined_ledger = replace(
            central,
            transactions=_union_central_and_branches(transactions, "terminal"),
            terminals=_union_central_and_branches(
                [central.terminals, load.read(BRANCH_TERMINALS)], TERMINALS.key
            ),
            blacklist=central.blacklist.unionByName(
                load.read(BRANCH_BLACKLIST).drop("folder")
            ),
        )
        all_findings = findings(combined_ledger, days, also=["folder"])
        branch_findings = skew_join(
            all_findings, loaded, ["folder", "report_dt"], "left_semi"
        )
        load.replace(BRANCH_FINDINGS, branch_findings, days)
    return warehouse.read(BRANCH_FINDINGS, days)


def _union_central_and_branches(
    tables: list[DataFrame], terminal_col: str
) -> DataFrame:
    """Union central and branch rows, prefixing terminal IDs by source to avoid collisions."""
    prefix = "coalesce(concat(length(folder), ':', folder), ':')"
    return union_all(tables).withColumn(
        terminal_col, F.expr(f"concat({prefix}, {terminal_col})")
    )


def _get_held_days(pending: DataFrame, attempted: DataFrame) -> DataFrame:
    """Return the pending days that were not loaded. A failed day blocks later days."""
    outcomes = pending.join(
        attempted.withColumnRenamed("status", "outcome"), _FOLDER_DAY, "left"
    )
    status = F.expr("coalesce(outcome, nullif(status, 'admitted'), 'blocked')")
    return outcomes.withColumn("status", status).filter("status != 'loaded'")


def _candidate_files(
    files: DataFrame, manifest: DataFrame, pending: DataFrame
) -> DataFrame:
    """Return the selected files for the pending days that pass the readiness check."""
    ready_days = pending.filter("status = 'admitted'")
    selected = manifest.filter("status = 'chosen'").join(
        ready_days, _FOLDER_DAY, "left_semi"
    )
    contents = files.select("folder", "file_name", "content")
    return contents.join(
        selected.select(*_FOLDER_DAY, "file_name", "feed"), ["folder", "file_name"]
    )


def _get_attempted_days(candidates: DataFrame, errors: list[DataFrame]) -> DataFrame:
    """Return each folder's candidate days through its first failed day, with a ``status``."""
    failed_days = [df.selectExpr(*_FOLDER_DAY, "file_dt AS fault_dt") for df in errors]
    return (
        union_all([candidates.select(*_FOLDER_DAY), *failed_days])
        .groupBy(*_FOLDER_DAY)
        .agg(F.expr("min(fault_dt) AS fault_dt"))
        .withColumn("stop_dt", F.min("fault_dt").over(Window.partitionBy("folder")))
        .filter("stop_dt IS NULL OR file_dt <= stop_dt")
        .selectExpr(*_FOLDER_DAY, "IF(fault_dt IS NULL, 'loaded', 'failed') AS status")
    )


def _write_transactions(load: Load, lines: DataFrame) -> DataFrame:
    appended = load.append(BRANCH_TRANSACTIONS, valid_transactions(lines, "folder"))
    written = appended.read(BRANCH_TRANSACTIONS)
    return written.selectExpr("folder", "load_dt", "amt", "1 AS transaction")


def _write_blacklist(load: Load, sheets: DataFrame) -> DataFrame:
    rows = workbooks.blacklist_rows(sheets.filter(F.col("feed") == BLACKLIST_FEED))
    entries = rows.filter("is_new").selectExpr(
        "folder", "passport_num", "file_dt AS entry_dt"
    )
    appended = load.append(BRANCH_BLACKLIST, entries)
    return appended.read(BRANCH_BLACKLIST).selectExpr(
        "folder", "entry_dt AS load_dt", "1 AS entry"
    )


def _write_terminals(load: Load, sheets: DataFrame, loaded: DataFrame) -> DataFrame:
    rows = workbooks.terminal_rows(sheets.filter(F.col("feed") == TERMINALS_FEED))
    rows = rows.select(*_FOLDER_DAY, *workbooks.TERMINAL_LAYOUT)
    load.append(BRANCH_QUARANTINE, rows.filter("terminal_id IS NULL"))
    merged = merge_daily_snapshots(
        load.read_unsettled(BRANCH_TERMINALS),
        rows.filter("terminal_id IS NOT NULL").withColumnRenamed(
            "file_dt", "snapshot_dt"
        ),
        ["folder", TERMINALS.key],
        days=loaded.withColumnRenamed("file_dt", "snapshot_dt"),
    )
    store_versions(load, BRANCH_TERMINALS, merged)
    return load.read(BRANCH_TERMINALS).selectExpr(
        "folder", "CAST(effective_from AS date) AS load_dt", "1 AS version"
    )
