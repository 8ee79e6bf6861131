"""Build SCD Type 2 history from source tables that are updated in place."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.functions.clock import timestamp_literal
from nightledger.functions.versions import is_current, is_open
from nightledger.history.upkeep import recompute_effective_to
from nightledger.model import Dimension
from nightledger.operators import scd
from nightledger.operators.rows import quoted
from nightledger.plans.control import advance_watermark, read_watermark
from nightledger.sources.changes import (
    changed_rows,
    null_key_rows,
    measure_changes,
    present_keys,
)
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Load, Table, Warehouse

log = logging.getLogger(__name__)

# Control table holding the timestamp of the last completed run per job and dimension.
COMPLETED_RUNS = "completed_runs"


@dataclass(frozen=True)
class WatermarkUpdate:
    """The row count of one extract, and the source's watermark before and after it."""

    old_mark: datetime | None
    rows_extracted: int
    new_mark: datetime | None


def stage_source(
    load: Load, dimension: Dimension, table: DataFrame, since: datetime | None = None
) -> None:
    """Overwrite a dimension's staging and quarantine tables from the source.

    Downstream steps read the staged copy, so concurrent source updates and task retries cannot
    make the merge inconsistent with the watermark.
    """
    extracts = {
        dimension.staged_changes: changed_rows(table, dimension, since),
        dimension.staged_keys: present_keys(table, dimension),
        dimension.quarantine: null_key_rows(table, dimension),
    }
    run_in_parallel(
        load.spark, [partial(load.replace, *extract) for extract in extracts.items()]
    )


def extract_changes(
    load: Load, dimension: Dimension, table: DataFrame, since: datetime | None
) -> WatermarkUpdate:
    """Stage the rows changed after ``since`` and advance the watermark to their latest timestamp.

    That timestamp is read before staging. Partitions of a live source are read at different times,
    so a later timestamp in one must not advance the watermark past a change missed in another. If
    the source changes during staging, the watermark is set one second earlier so that the next
    extract covers that second.
    """
    old_watermark = read_watermark(load, dimension.name)
    initial_stats = measure_changes(table, since)
    stage_source(load, dimension, table, since)
    new_watermark = initial_stats.rounded
    if new_watermark and measure_changes(table, since) != initial_stats:
        new_watermark -= timedelta(seconds=1)
    advance_watermark(load, dimension.name, new_watermark)
    log.info("Extracted %d rows of %s", initial_stats.rows, dimension.name)
    return WatermarkUpdate(
        old_watermark, initial_stats.rows, read_watermark(load, dimension.name)
    )


def store_versions(load: Load, history: Table, versions: DataFrame) -> None:
    """Write the result of a merge into ``load.read_unsettled(history)`` back to the table.

    Closed versions are immutable, so later merges neither read nor rewrite them.
    """
    load.revise(history, versions, is_final=~is_open())


def initialize_history(
    warehouse: Warehouse, dimension: Dimension, table: DataFrame
) -> None:
    """Create a history table with one open version per distinct source row.

    Each version is effective from its row's timestamp. Does nothing if the table already exists.
    """
    if warehouse.has(dimension.history):
        return
    with warehouse.load() as load:
        extract_changes(load, dimension, table, since=None)
        load.replace(
            dimension.history,
            _as_versions(_read_staged_changes(load, dimension)).distinct(),
        )


def merge_source(
    warehouse: Warehouse, dimension: Dimension, table: DataFrame, run_time: datetime
) -> None:
    """Merge deletions and the rows changed since the watermark into a dimension's history.

    Changes are effective from their own timestamp. The source does not record deletion times, so
    deletions are effective from ``run_time``. Repeating a completed run is a no-op, and a run with
    no changes or deletions writes no history.
    """
    with warehouse.load() as load:
        if not _claim_run(load, f"merge {dimension.name}", run_time):
            return
        update = extract_changes(
            load, dimension, table, since=read_watermark(load, dimension.name)
        )
        changes = _read_staged_changes(load, dimension)
        source_keys = load.read(dimension.staged_keys)
        history = _read_history_or_empty(load, dimension, changes)
        if load.has(dimension.history) and not update.rows_extracted:
            if scd.tombstones(
                history.filter(is_current()), source_keys, timestamp_literal(run_time)
            ).isEmpty():
                return
        merged = scd.merge_changes(
            history, changes, source_keys, [dimension.key], run_time
        )
        store_versions(load, dimension.history, merged)


def resync_source(
    warehouse: Warehouse, dimension: Dimension, table: DataFrame, run_time: datetime
) -> None:
    """Merge the full source as a snapshot taken at ``run_time``, ignoring row timestamps.

    This captures changes whose timestamp is missing, or is at or before the watermark.
    """
    with warehouse.load() as load:
        if not _claim_run(load, f"resync {dimension.name}", run_time):
            return
        extract_changes(load, dimension, table, since=None)
        snapshot = _read_staged_changes(load, dimension)
        history = _read_history_or_empty(load, dimension, snapshot)
        merged = scd.merge_snapshot(history, snapshot, [dimension.key], run_time)
        store_versions(load, dimension.history, merged)


def repair_history(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Rewrite a history table to fix gaps, overlaps and unclosed versions.

    Returns the versions whose ``effective_to`` changed, with the previous value in ``stored_to``.
    """
    with warehouse.load() as load:
        recomputed = recompute_effective_to(load.read(dimension.history), dimension.key)
        repaired = materialize(recomputed, "repaired")
        load.replace(dimension.history, repaired.drop("stored_to"))
    return repaired.filter("stored_to IS DISTINCT FROM effective_to")


def _claim_run(load: Load, job: str, run_time: datetime) -> bool:
    """Record this run as completed by ``load``. Return False if an earlier load completed it."""
    if load.control(COMPLETED_RUNS).get(job) == str(run_time):
        log.info("Skipping '%s', which is already complete for %s", job, run_time)
        return False
    load.record(COMPLETED_RUNS, job, str(run_time))
    return True


def _read_staged_changes(load: Load, dimension: Dimension) -> DataFrame:
    return load.read(dimension.staged_changes).filter(
        F.isnotnull(quoted(dimension.key))
    )


def _as_versions(changes: DataFrame) -> DataFrame:
    *attributes, start_col = changes.columns
    return scd.open_versions(changes, attributes, start_col)


def _read_history_or_empty(
    load: Load, dimension: Dimension, changes: DataFrame
) -> DataFrame:
    if load.has(dimension.history):
        return load.read_unsettled(dimension.history)
    return _as_versions(changes).limit(0)
