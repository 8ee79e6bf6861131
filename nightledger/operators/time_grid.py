"""Time bucketing that turns an interval join on keys with many versions into an equi-join."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.clock import seconds_between
from nightledger.operators.skew import skew_join
from nightledger.storage.scratch import materialize


@dataclass(frozen=True)
class TimeGrid:
    """Fixed-width time buckets between the earliest and latest version start of selected keys.

    Out-of-range times are clamped to the key's first or last bucket. Keys that are not in the grid
    have a single bucket.
    """

    layout: DataFrame

    @classmethod
    def over(cls, versions: DataFrame, key: str) -> TimeGrid:
        """Build a grid for the keys in ``versions``.

        A key's bucket width is the larger of its mean version duration and the mean interval
        between starts. Each version therefore spans few buckets and each bucket contains few
        versions, unless the versions overlap.
        """
        bounds = versions.groupBy(key).agg(
            F.min("effective_from").alias("_origin"),
            F.max("effective_from").alias("_horizon"),
        )
        mean_duration = F.avg(
            seconds_between("effective_from", "least(effective_to, _horizon)")
        )
        mean_interval = seconds_between("_origin", "_horizon") / F.count("*")
        layout = (
            skew_join(versions, bounds, key)
            .groupBy(F.col(key).alias("_grid_key"), "_origin", "_horizon")
            .agg(
                (F.floor(F.greatest(mean_duration, mean_interval)) + 1).alias("_width")
            )
        )
        return cls(materialize(layout, "time-grid"))

    def place_moments(self, df: DataFrame, key: str, time_col: str) -> DataFrame:
        """Add a ``_slot`` column with the bucket that contains each row's ``time_col``."""
        return self._place(df, key, F.expr(f"{_slot_expr(time_col)} AS _slot"))

    def place_periods(self, periods: DataFrame, key: str) -> DataFrame:
        """Explode each period into one row per ``_slot`` it spans, flagging its ``_first_slot``."""
        buckets = (
            f"sequence({_slot_expr('effective_from')}, {_slot_expr('effective_to')})"
        )
        to_struct = "(slot, position) -> named_struct('_slot', slot, '_first_slot', position = 0)"
        return self._place(
            periods, key, F.inline(F.expr(f"transform({buckets}, {to_struct})"))
        )

    def _place(self, df: DataFrame, key: str, bucket_expr: Column) -> DataFrame:
        joined = skew_join(df, self.layout, F.expr(f"{key} = _grid_key"), "left")
        return joined.select(*df.columns, bucket_expr)


def _slot_expr(time_col: str) -> str:
    clamped = f"least(greatest({time_col}, _origin), _horizon)"
    return f"coalesce(CAST({clamped} - _origin AS bigint) DIV _width, 0)"
