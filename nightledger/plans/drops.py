"""Ingest complete days from the inbox, in date order and exactly once."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.functions.clock import on_days
from nightledger.operators.rows import distinct_days
from nightledger.plans import feeds
from nightledger.plans.control import queue_reports, read_file_watermark
from nightledger.plans.notices import INBOX_NOTICES, write_notices
from nightledger.sources.inbox import DailyFeeds, Inbox
from nightledger.sources.landing import classify_files, check_day_readiness
from nightledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def ingest_inbox(warehouse: Warehouse, inbox: Inbox) -> list[date]:
    """Load every ready day, queue it for reporting and return the days loaded.

    All days are read in one scan per feed. The three feeds, audit rows, file watermark and pending
    reports are committed atomically. Nothing is written to the warehouse for other days: they are
    listed with any ignored file names in ``INBOX_NOTICES``, stored alongside the warehouse.
    """
    manifest = classify_files(inbox.entries())
    readiness = check_day_readiness(manifest, read_file_watermark(warehouse))
    ready_days = distinct_days(readiness.filter("status = 'admitted'"), "file_dt")
    drop = inbox.read(ready_days) if ready_days else None
    days = list(drop.days) if drop else []
    held_days = _get_held_days(readiness, days)
    tasks = [partial(write_notices, warehouse, INBOX_NOTICES, manifest, held_days)]
    if days:
        tasks.append(partial(_load_days, warehouse, drop))
    else:
        log.warning("There are no files to load")
    run_in_parallel(warehouse.spark, tasks)
    return days


def _load_days(warehouse: Warehouse, drop: DailyFeeds) -> None:
    with warehouse.load() as load:
        audits = run_in_parallel(
            load.spark,
            [
                partial(feeds.append_transactions, load, drop.lines),
                partial(feeds.append_blacklist, load, drop.blacklist),
                partial(feeds.fold_terminal_snapshots, load, drop.terminals, drop.days),
            ],
        )
        feeds.record_audit(load, audits, drop.days)
        queue_reports(load, drop.days)
    log.info("Loaded the files of %s", ", ".join(map(str, drop.days)))


def _get_held_days(readiness: DataFrame, loaded_days: list[date]) -> DataFrame:
    """Return the days not loaded. The first ready one is unreadable and blocks the later ones."""
    reason = f"""CASE WHEN status != 'admitted' THEN status
                      WHEN load_order = {len(loaded_days) + 1} THEN 'unreadable' ELSE 'blocked' END"""
    return readiness.filter(~on_days("file_dt", loaded_days)).withColumn(
        "status", F.expr(reason)
    )
