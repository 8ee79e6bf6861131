"""Merge changes, deletions and snapshots into slowly changing dimension (SCD) Type 2 history.

Every merge applies the same three rules to the open versions:

1. an incoming row that matches no current version is inserted as a new live version;
2. a current version whose key is missing from the source gets a tombstone with its attributes;
3. an open version is closed one second before the next later start among its key's open versions.

Rows of non-hot keys are collected into per-key arrays and merged there, so any number of successive
merges takes one shuffle. Hot keys use joins, one merge at a time, which distributes them across
tasks. Closed versions and versions with a null key pass through unchanged and are never shuffled.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.clock import (
    day_array,
    epoch_seconds,
    timestamp_literal,
    plus_seconds,
)
from nightledger.functions.versions import (
    DELETED,
    LIVE,
    VERSION_COLUMNS,
    is_current,
    is_open,
    open_end,
)
from nightledger.operators.ordered import preceding_in_blocks
from nightledger.operators.rows import quoted, union_all
from nightledger.operators.skew import (
    HotKeys,
    Step,
    group_limit,
    skew_join,
    window_limit,
    null_safe_anti_join,
)
from nightledger.storage.scratch import materialize

_MERGE_TIMES = "array<timestamp_ntz>"


def merge_changes(
    history: DataFrame,
    changes: DataFrame,
    source_keys: DataFrame,
    keys: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Apply one incremental merge and return the full history.

    ``changes`` has the history's attribute columns, with the effective start time as its last
    column. Keys in neither ``changes`` nor ``source_keys`` are deleted as of ``run_time``.
    """
    aliases = _ColumnAliases(history)
    start = F.col(quoted(changes.columns[-1])).alias("start_dt")
    observations = [
        changes.select(*aliases.columns(), start, F.lit(True).alias("is_change")),
        source_keys.select(*aliases.columns(keys), F.lit(False).alias("is_change")),
    ]
    return _merge_once(history, union_all(observations), keys, run_time)


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    snapshot_time: datetime,
) -> DataFrame:
    """Merge one full snapshot and return the full history."""
    return _merge_once(
        history,
        _snapshots_to_observations(snapshot, history, timestamp_literal(snapshot_time)),
        keys,
        snapshot_time,
    )


def merge_daily_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    days: Sequence[date] | DataFrame,
) -> DataFrame:
    """Merge the snapshots for ``days`` in date order and return the full history.

    ``snapshots`` has the history's attribute columns and ``snapshot_dt``. Each snapshot takes
    effect at midnight, and a listed day with no rows deletes every key. If groups of keys have
    different snapshot dates, pass ``days`` as a DataFrame of the grouping columns and
    ``snapshot_dt``.
    """
    snapshot_time = F.expr("CAST(snapshot_dt AS timestamp_ntz)")
    observations = _snapshots_to_observations(snapshots, history, snapshot_time)
    if not isinstance(days, DataFrame):
        times = day_array(days).cast(_MERGE_TIMES)
        return _merge(
            history,
            observations,
            keys,
            lambda df: df.withColumn("times", times),
            len(days),
        )

    groups = days.groupBy(
        *_ColumnAliases(history).columns(days.drop("snapshot_dt").columns)
    )
    schedules = groups.agg(F.sort_array(F.collect_set(snapshot_time)).alias("times"))

    def with_times(df: DataFrame) -> DataFrame:
        joined = skew_join(df, schedules, schedules.columns[:-1], "left")
        return joined.withColumn(
            "times", F.coalesce("times", F.array().cast(_MERGE_TIMES))
        )

    max_days = schedules.agg(F.max(F.size("times"))).first()[0] or 0
    return _merge(history, observations, keys, with_times, max_days)


def attribute_columns(history: DataFrame) -> list[str]:
    """Return the history's entity columns, including the key and excluding version metadata."""
    return [name for name in history.columns if name not in VERSION_COLUMNS]


def open_versions(
    df: DataFrame,
    attributes: Sequence[str],
    start: Column | str,
    deleted_flag: str = LIVE,
) -> DataFrame:
    """Convert rows to open versions effective from ``start``."""
    versions = df.select(
        *map(quoted, attributes), start, open_end(), F.lit(deleted_flag)
    )
    return versions.toDF(*attributes, *VERSION_COLUMNS)


def tombstones(
    current: DataFrame, source_keys: DataFrame, deleted_at: Column
) -> DataFrame:
    """Build a tombstone for each current version whose key is missing from ``source_keys``."""
    deleted = skew_join(
        current, source_keys.distinct(), source_keys.columns, "left_anti"
    )
    return open_versions(deleted, attribute_columns(current), deleted_at, DELETED)


def set_effective_to(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Close each version one second before its key's next later start, or leave it open.

    Versions with the same start get the same end. A version with a null start stays open and does
    not close any other version. Keys must not be null.
    """

    def next_start_by_window(df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*keys).orderBy(
            epoch_seconds("effective_from").desc()
        )
        frame = latest_first.rangeBetween(Window.unboundedPreceding, -1)
        next_start = F.when(
            F.isnotnull("effective_from"), F.min("effective_from").over(frame)
        )
        return df.withColumn("_next_from", next_start)

    def next_start_by_blocks(df: DataFrame) -> DataFrame:
        starts = df.select(*keys, "effective_from").distinct()
        next_starts = preceding_in_blocks(
            keys,
            starts,
            ["effective_from"],
            descending=True,
            _next_from=(F.min, "effective_from"),
        )
        return skew_join(df, next_starts, [*keys, "effective_from"], "left")

    hot_keys = HotKeys.find(versions, keys, window_limit(versions.sparkSession))
    end = F.coalesce(plus_seconds("_next_from", -1), open_end())
    updated = hot_keys.route(
        versions, next_start_by_window, next_start_by_blocks
    ).withColumn("effective_to", end)
    return updated.select(*map(quoted, versions.columns))


class _ColumnAliases:
    """Positional aliases for attribute columns, which avoid quoting and name collisions."""

    def __init__(self, history: DataFrame) -> None:
        self.of = {
            name: f"a{index}" for index, name in enumerate(attribute_columns(history))
        }

    def columns(self, names: Sequence[str] | None = None) -> list[Column]:
        return [F.col(quoted(name)).alias(self.of[name]) for name in names or self.of]


def _snapshots_to_observations(
    snapshots: DataFrame, history: DataFrame, snapshot_time: Column
) -> DataFrame:
    time_cols = (snapshot_time.alias("start_dt"), snapshot_time.alias("merged_at"))
    attributes = _ColumnAliases(history).columns()
    return snapshots.select(*attributes, *time_cols, F.lit(True).alias("is_change"))


def _merge_once(
    history: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    merge_time: datetime,
) -> DataFrame:
    observations = observations.withColumn("merged_at", timestamp_literal(merge_time))
    times = F.array(timestamp_literal(merge_time))
    return _merge(
        history, observations, keys, lambda df: df.withColumn("times", times), 1
    )


def _merge(
    history: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    with_times: Step,
    max_merges: int,
) -> DataFrame:
    """Apply a merge for each timestamp, in order, in the ``times`` column added by ``with_times``.

    Each row of ``observations`` records that its key exists at merge time ``merged_at``. If
    ``is_change`` is true, it also has attribute values effective from ``start_dt``. Its attribute
    columns must already use their ``_ColumnAliases`` names.
    """
    aliases = _ColumnAliases(history)
    history = history.select(*aliases.columns(), *VERSION_COLUMNS)
    attributes, keys = list(aliases.of.values()), [aliases.of[key] for key in keys]
    has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    is_mergeable = is_open() & has_key
    merge_input = union_all(
        [history.filter(is_mergeable), observations.filter(has_key)]
    )
    hot_keys = HotKeys.find(
        merge_input, keys, group_limit(history.sparkSession) + max_merges
    )
    merged = hot_keys.route(
        merge_input,
        ordinary=lambda df: _merge_in_arrays(df, keys, attributes, with_times),
        hot=lambda df: _merge_with_joins(with_times(df), keys, attributes, max_merges),
    )
    return (
        history.filter(~is_mergeable)
        .unionByName(merged)
        .toDF(*aliases.of, *VERSION_COLUMNS)
    )


def _merge_in_arrays(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], with_times: Step
) -> DataFrame:
    version_sql = f"struct(_state AS state, {', '.join(VERSION_COLUMNS)})"
    grouped = (
        df.repartition(*keys)
        .withColumn("_state", F.struct(*attributes))
        .groupBy(*keys)
        .agg(
            F.expr(
                f"collect_list({version_sql}) FILTER (WHERE merged_at IS NULL) AS versions"
            ),
            F.expr(
                "collect_list(struct(merged_at, is_change, start_dt, _state AS state)) AS seen"
            ),
        )
    )
    merged = F.aggregate("times", "versions", _merge_one_key)
    return (
        with_times(grouped).select(F.inline(merged)).select("state.*", *VERSION_COLUMNS)
    )


def _merge_one_key(versions: Column, now: Column) -> Column:
    """Apply the three merge rules to one key's array of versions at merge time ``now``."""
    observations = F.filter("seen", lambda o: o.merged_at == now)
    current = F.filter(
        versions, lambda v: (v.effective_to == open_end()) & (v.deleted_flg == LIVE)
    )
    changes = F.filter(
        observations, lambda o: o.is_change & ~F.array_contains(current.state, o.state)
    )
    inserts = F.transform(
        changes, lambda o: _build_version_struct(o.state, o.start_dt, LIVE)
    )
    deletes = F.transform(
        current, lambda v: _build_version_struct(v.state, now, DELETED)
    )
    in_source = F.size(observations) > 0
    combined = F.concat(
        versions, F.when(in_source, F.array_distinct(inserts)).otherwise(deletes)
    )
    # Bind the array to a lambda variable so that it is evaluated once, not once per reference.
    merged = F.transform(F.array(combined), _close_superseded_versions)[0]
    is_unchanged = (F.size(versions) == 1) & in_source & (F.size(changes) == 0)
    return F.when(is_unchanged, versions).otherwise(merged)


def _close_superseded_versions(versions: Column) -> Column:
    open_starts = F.filter(
        versions, lambda v: v.effective_to == open_end()
    ).effective_from

    def close_if_superseded(version: Column) -> Column:
        next_start = F.array_min(
            F.filter(open_starts, lambda ts: ts > version.effective_from)
        )
        end = F.when(
            version.effective_to == open_end(), next_start - F.expr("INTERVAL 1 SECOND")
        )
        return version.withField("effective_to", F.coalesce(end, version.effective_to))

    return F.transform(versions, close_if_superseded)


def _build_version_struct(state: Column, start: Column, deleted_flag: str) -> Column:
    fields = zip(
        ("state", *VERSION_COLUMNS),
        (state, start, open_end(), F.lit(deleted_flag)),
        strict=True,
    )
    return F.struct(*(value.alias(name) for name, value in fields))


def _merge_with_joins(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], max_merges: int
) -> DataFrame:
    df = materialize(df, "hot-rows")
    retained_cols = [*attributes, "times"]
    history = df.filter("merged_at IS NULL").select(*retained_cols, *VERSION_COLUMNS)
    for merge_index in range(max_merges):
        now = F.get("times", merge_index)
        is_mergeable = now.isNotNull() & is_open()
        current = history.filter(is_mergeable & is_current())
        observations = df.filter(F.col("merged_at") == now)
        incoming = open_versions(
            observations.filter("is_change"), retained_cols, "start_dt"
        ).distinct()
        version_dfs = [
            history.filter(is_mergeable),
            null_safe_anti_join(incoming, current.select(*attributes).distinct()),
            tombstones(current, observations.select(*keys), now),
        ]
        updated = set_effective_to(
            materialize(union_all(version_dfs), "hot-versions"), keys
        )
        history = materialize(
            updated.unionByName(history.filter(~is_mergeable)), "hot-history"
        )
    return history.drop("times")
