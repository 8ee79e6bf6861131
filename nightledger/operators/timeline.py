"""Point-in-time joins and interval operations on SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.clock import epoch_seconds, plus_seconds
from nightledger.functions.versions import INTERVAL_COLUMNS, is_live
from nightledger.operators.ordered import (
    AggregateSpec,
    RunningAggregator,
    run_in_key_order,
    preceding_in_blocks,
)
from nightledger.operators.skew import HotKeys, group_limit, skew_join, window_limit
from nightledger.operators.time_grid import TimeGrid
from nightledger.storage.scratch import materialize

# Buckets of up to 2**38 seconds cover any interval within the years 1 to 9999.
_TOP_LEVEL = 38

_JOIN_NAMES = {
    "effective_from": "_from",
    "effective_to": "_to",
    "_slot": "_version_slot",
    "_first_slot": "_version_first_slot",
}
_JOIN_COLUMNS = ("_key", "_slot", "_first_slot", *_JOIN_NAMES.values())


@dataclass(frozen=True)
class Timeline:
    """Versioned records, each valid from ``effective_from`` to ``effective_to``, both inclusive.

    Versions may have overlaps, duplicates and gaps. ``hot`` holds the keys with too many versions
    to scan efficiently; every operation has a separate, exact plan for them. ``busy`` optionally
    holds the keys that are skewed on the probe side of a join, which ``look_up`` salts.
    """

    versions: DataFrame
    key: str
    hot: HotKeys
    busy: HotKeys = field(default_factory=HotKeys)

    @classmethod
    def of(cls, history: DataFrame, key: str, keyless: bool = False) -> Timeline:
        """Build a timeline from the versions with a non-empty interval and a non-null key.

        If ``keyless`` is true, null-key versions are kept too, although lookups never match them.
        """
        versions = history.filter("effective_from <= effective_to")
        if not keyless:
            versions = versions.filter(f"{key} IS NOT NULL")
        return cls(
            versions,
            key,
            HotKeys.find(history, [key], group_limit(history.sparkSession)),
        )

    @property
    def attributes(self) -> list[str]:
        """The column names other than the key and the validity interval."""
        return [
            name
            for name in self.versions.columns
            if name not in (self.key, *INTERVAL_COLUMNS)
        ]

    def live(self) -> Timeline:
        """Return a timeline with tombstones filtered out."""
        return replace(self, versions=self.versions.filter(is_live()))

    def select(self, *attributes: Column | str) -> Timeline:
        """Return a timeline with only the key, the validity interval and the given attributes."""
        versions = self.versions.select(self.key, *INTERVAL_COLUMNS, *attributes)
        return replace(self, versions=versions)

    def stored(self) -> Timeline:
        """Return a timeline materialized to scratch storage, for reuse across query plans."""
        return replace(self, versions=materialize(self.versions, "timeline"))

    def salted_for(self, df: DataFrame, key: str | None = None) -> Timeline:
        """Return a timeline with ``busy`` set to the skewed keys of ``df``."""
        skew_threshold = window_limit(df.sparkSession)
        return replace(self, busy=HotKeys.find(df, [key or self.key], skew_threshold))

    def look_up(
        self,
        df: DataFrame,
        timestamp_col: str,
        key: str | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join each row to the attributes of every version valid as of its ``timestamp_col``.

        ``key`` is the join key in ``df``, if named differently. ``how`` is inner or any left join.
        """
        key, versions = key or self.key, self.versions
        condition = f"{key} = _key AND {timestamp_col} BETWEEN _from AND _to"
        if self.hot:
            grid = TimeGrid.over(self.hot.among(versions), self.key)
            df = grid.place_moments(df, key, timestamp_col)
            versions = grid.place_periods(versions, self.key)
            condition += " AND _slot = _version_slot"
        versions = self._renamed(versions)
        joined = self.busy.salted_join(
            df, timestamp_col, versions, ["_key"], F.expr(condition), how
        )
        return joined.drop(*_JOIN_COLUMNS)

    def intersect(self, intervals: DataFrame) -> DataFrame:
        """Join each interval to every overlapping version and clip it to the overlap."""
        versions = self.versions
        condition = (
            f"{self.key} = _key AND effective_from <= _to AND _from <= effective_to"
        )
        if self.hot:
            grid = TimeGrid.over(self.hot.among(versions), self.key)
            intervals = grid.place_periods(intervals, self.key)
            versions = grid.place_periods(versions, self.key)
            # A pair may share several slots. Match only in the first to avoid duplicates.
            condition += (
                " AND _slot = _version_slot AND (_first_slot OR _version_first_slot)"
            )
        return (
            skew_join(intervals, self._renamed(versions), F.expr(condition))
            .withColumn("effective_from", F.greatest("effective_from", "_from"))
            .withColumn("effective_to", F.least("effective_to", "_to"))
            .drop(*_JOIN_COLUMNS)
        )

    def stays(self) -> Timeline:
        """Merge overlapping or adjacent versions with equal attributes (gaps and islands).

        The new ``versions`` attribute counts the merged rows. A lookup on the result matches each
        distinct combination of attributes once.
        """
        keys = [self.key, *self.attributes]

        def aggregate_by_start(versions: DataFrame) -> DataFrame:
            return versions.groupBy(*keys, "effective_from").agg(
                F.expr("max(effective_to) AS effective_to"),
                F.expr("sum(versions) AS versions"),
            )

        def merge_intervals(
            versions: DataFrame, preceding: RunningAggregator
        ) -> DataFrame:
            starts = aggregate_by_start(versions.withColumn("versions", F.lit(1)))
            starts = preceding(
                starts, ["effective_from"], reach=(F.max, "effective_to")
            )
            island_start = (
                "IF(effective_from <= reach + INTERVAL 1 SECOND, NULL, effective_from)"
            )
            starts = starts.withColumn("opening", F.expr(island_start))
            starts = preceding(starts, ["effective_from"], opened=(F.max, "opening"))
            return aggregate_by_start(
                starts.withColumn("effective_from", F.coalesce("opening", "opened"))
            )

        return replace(
            self,
            versions=run_in_key_order(self.versions, keys, merge_intervals, self.hot),
        )

    def without_overlaps(self) -> Timeline:
        """Keep one version per key at any point in time, so that lookups never fan out.

        The version with the latest start takes precedence. Ties go to the greatest attribute
        values, compared from left to right with nulls lowest.
        """
        latest = self.extremes(
            winner=(F.max, F.struct("effective_from", *self.attributes))
        )
        return latest.select(*(f"winner.{name}" for name in self.attributes))

    def extremes(self, **folds: AggregateSpec) -> Timeline:
        """Return disjoint intervals, each with min/max aggregates over the versions valid in it."""
        values = self.select(
            *(_as_column(col).alias(name) for name, (_, col) in folds.items())
        )
        agg_funcs = {name: agg_func for name, (agg_func, _) in folds.items()}
        segments = self.hot.route(
            values.versions,
            ordinary=partial(_extremes_in_arrays, key=self.key, folds=agg_funcs),
            hot=partial(_extremes_in_buckets, key=self.key, folds=agg_funcs),
        )
        return replace(self, versions=segments)

    def _renamed(self, versions: DataFrame) -> DataFrame:
        return versions.withColumnsRenamed({self.key: "_key", **_JOIN_NAMES})


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _extremes_in_arrays(
    versions: DataFrame, key: str, folds: Mapping[str, Callable]
) -> DataFrame:
    """Split each non-hot key's history at every version boundary and aggregate each segment."""
    boundaries_expr = """array_sort(array_union(
        versions.effective_from, transform(versions, v -> v.effective_to + INTERVAL 1 SECOND)))"""
    valid_expr = (
        "filter(versions, v -> v.effective_from <= edge AND edge <= v.effective_to)"
    )
    array_funcs = {F.min: F.array_min, F.max: F.array_max}
    return (
        versions.groupBy(key)
        .agg(F.collect_list(F.struct(*INTERVAL_COLUMNS, *folds)).alias("versions"))
        .withColumn("edges", F.expr(boundaries_expr))
        .selectExpr("*", "posexplode(edges) AS (position, edge)")
        .withColumn("valid", F.expr(valid_expr))
        .filter("size(valid) > 0")
        .select(
            key,
            F.expr("edge AS effective_from"),
            plus_seconds("get(edges, position + 1)", -1).alias("effective_to"),
            *(
                array_funcs[agg_func](f"valid.{name}").alias(name)
                for name, agg_func in folds.items()
            ),
        )
    )


def _extremes_in_buckets(
    versions: DataFrame, key: str, folds: Mapping[str, Callable]
) -> DataFrame:
    """Compute per-segment aggregates for hot keys without comparing versions pairwise.

    Time is divided into buckets of 1, 2, 4, ... seconds. The first and last full buckets of each
    size within a version together cover it exactly. Versions are aggregated per bucket, then each
    segment aggregates the few buckets that contain its start.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in folds.items()]
    intervals = versions.withColumn("beyond", plus_seconds("effective_to", 1))
    buckets = (
        intervals.withColumns(
            {"lo": epoch_seconds("effective_from"), "hi": epoch_seconds("beyond")}
        )
        .selectExpr("*", "explode(sequence(0, int(log2(hi - lo + 1)))) AS level")
        .selectExpr(
            "*", "-(-lo >> level) AS first_cell", "(hi >> level) - 1 AS last_cell"
        )
        .filter("first_cell <= last_cell")
        .withColumn("cell", F.explode(F.array("first_cell", "last_cell")))
        .groupBy(key, "level", "cell")
        .agg(*agg_exprs)
    )
    boundaries = intervals.select(
        key, F.explode(F.array("effective_from", "beyond")).alias("edge")
    )
    segments = preceding_in_blocks(
        [key],
        boundaries.distinct(),
        ["edge"],
        descending=True,
        next_edge=(F.min, "edge"),
    )
    return (
        segments.withColumn("second", epoch_seconds("edge"))
        .selectExpr("*", f"explode(sequence(0, {_TOP_LEVEL})) AS level")
        .withColumn("cell", F.expr("second >> level"))
        .join(buckets.hint("merge"), [key, "level", "cell"])
        .groupBy(
            key,
            F.expr("edge AS effective_from"),
            plus_seconds("next_edge", -1).alias("effective_to"),
        )
        .agg(*agg_exprs)
    )
