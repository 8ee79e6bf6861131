"""Ordered per-key operations that avoid processing all of a hot key's rows in one task."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightledger.functions.clock import DAY_SECONDS, epoch_seconds
from nightledger.operators.skew import (
    HotKeys,
    repartition_by_keys,
    task_count,
    window_limit,
)
from nightledger.storage.scratch import materialize

# An aggregate function (F.sum, F.min or F.max) and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]
RunningAggregator = Callable[..., DataFrame]

_COMBINE = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


def earlier_rows(window: WindowSpec) -> WindowSpec:
    """Return the frame of all preceding rows. It only expands, so each row is aggregated once."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles
    at most ``n`` rows per partition.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {n}")


def daily_views(rows: DataFrame, time_col: str, lookback: int) -> DataFrame:
    """Build a view of each calendar day's rows plus those of the preceding ``lookback`` seconds.

    Adds the day as ``view_dt`` and the time in epoch seconds as ``second``. A row shortly before
    midnight appears in two views. Windows partitioned by (key, ``view_dt``) then cover the full
    lookback period, while a hot key is split across days.
    """
    days = f"sequence(floor(second / {DAY_SECONDS}), floor((second + {lookback}) / {DAY_SECONDS}))"
    return (
        rows.withColumn("second", epoch_seconds(time_col))
        .withColumn("view_dt", F.explode(F.expr(days)))
        .withColumn("view_dt", F.expr("date_from_unix_date(CAST(view_dt AS int))"))
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], start: str, end: str, gap: int
) -> DataFrame:
    """Sessionize each key's spans that are at most ``gap`` seconds apart, summing other columns.

    Returns one row per key and ``gap``-second time bucket, with the session start in
    ``chain_start``. Spans that start in the same bucket always share a session, so they are
    aggregated before the shuffle. A key's window therefore scales with its time range, not its
    row count.
    """
    sum_fields = [
        (name, dtype) for name, dtype in spans.dtypes if name not in (*keys, start, end)
    ]
    buckets = spans.groupBy(*keys, time_bucket(start, gap).alias("cell")).agg(
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(
            F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
            for name, dtype in sum_fields
        ),
    )
    window = Window.partitionBy(*keys).orderBy(start)
    session_start = F.expr(
        f"IF({start} <= reach + INTERVAL {gap} SECONDS, NULL, {start})"
    )
    return (
        buckets.withColumn("reach", F.max(end).over(earlier_rows(window)))
        .withColumn("chain_start", F.max(session_start).over(window))
        .drop("reach")
    )


def time_bucket(time_col: str, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.floor(epoch_seconds(time_col) / max(width_seconds, 1))


def run_in_key_order(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, RunningAggregator], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply a transform that needs running aggregates over each key's unbounded history.

    It is called as ``transform(rows, preceding)`` and may call
    ``preceding(rows, order, descending=False, name=(F.sum, column), ...)`` to add the sum, minimum
    or maximum over the preceding rows with the same key. It must first aggregate rows that tie in
    ``order``, and must not combine rows with different keys.

    Non-hot keys are shuffled once, and all of the transform's windows and aggregates reuse that
    shuffle. Hot keys, detected here unless provided, are split into blocks scanned in parallel.
    Both paths scale the task count with the input, keeping per-task sorts and hash tables small.
    """
    if hot_keys is None:
        hot_keys = HotKeys.find(rows, keys, window_limit(rows.sparkSession))
    tasks = task_count(rows.sparkSession, hot_keys.total_rows)
    window_aggregator = partial(_aggregate_preceding_rows, keys)
    return hot_keys.route(
        rows,
        ordinary=lambda df: transform(
            repartition_by_keys(df, keys, tasks), window_aggregator
        ),
        hot=lambda df: transform(df, partial(preceding_in_blocks, keys, tasks=tasks)),
    )


def preceding_in_blocks(
    keys: Sequence[str],
    rows: DataFrame,
    order: Sequence[str],
    descending: bool = False,
    tasks: int | None = None,
    **folds: AggregateSpec,
) -> DataFrame:
    """Compute running aggregates over each key's preceding rows with a two-level prefix scan.

    Range partitioning splits the rows into evenly sized blocks. Each block is scanned
    independently and combined with the aggregates of the key's earlier blocks (one row per block).
    Blocks are materialized so that a retried task sees the same boundaries. ``tasks`` sets the
    number of blocks; by default Spark chooses it.
    """
    sort_cols = _ordering(order, descending)
    range_cols = [*keys, *sort_cols]
    partitioned = (
        rows.repartitionByRange(tasks, *range_cols)
        if tasks
        else rows.repartitionByRange(*range_cols)
    )
    blocks = materialize(
        partitioned.withColumn("_block", F.spark_partition_id()), "blocks"
    )
    block_keys = [*keys, "_block"]
    earlier_blocks = earlier_rows(Window.partitionBy(*keys).orderBy("_block"))
    block_prefixes = (
        blocks.groupBy(*block_keys)
        .agg(*(func(column).alias(name) for name, (func, column) in folds.items()))
        .withColumns(
            {name: func(name).over(earlier_blocks) for name, (func, _) in folds.items()}
        )
    )
    block_window = earlier_rows(Window.partitionBy(*block_keys).orderBy(*sort_cols))
    running_aggs = {
        name: _COMBINE[func](F.col(name), func(column).over(block_window))
        for name, (func, column) in folds.items()
    }
    joined = repartition_by_keys(blocks, block_keys, tasks).join(
        block_prefixes, block_keys
    )
    return joined.withColumns(running_aggs).drop("_block")


def _aggregate_preceding_rows(
    keys: Sequence[str],
    rows: DataFrame,
    order: Sequence[str],
    descending: bool = False,
    **folds: AggregateSpec,
) -> DataFrame:
    frame = earlier_rows(
        Window.partitionBy(*keys).orderBy(*_ordering(order, descending))
    )
    return rows.withColumns(
        {name: func(col).over(frame) for name, (func, col) in folds.items()}
    )


def _ordering(order: Sequence[str], descending: bool) -> list[Column | str]:
    return [F.desc(name) if descending else name for name in order]
