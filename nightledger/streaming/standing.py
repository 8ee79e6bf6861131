"""Incrementally maintain query results, including for arbitrarily late data."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.clock import (
    DAY_SECONDS,
    day_of,
    expand_days,
    on_days,
    max_day_offset,
)
from nightledger.operators.skew import Step, skew_join
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Load, Snapshot, Table

# When a batch supplies at least this fraction of a day's input, filtering to its keys costs more
# than recomputing the full day. This threshold affects performance only, not results.
_FULL_DAY_RECOMPUTE_RATIO = 0.75


@dataclass(frozen=True)
class IncrementalQuery:
    """A batch query whose result is maintained incrementally by key and day.

    ``summarise`` reduces a batch to rows of the input table ``evidence``, and ``derive`` computes
    ``result`` rows from that input. An input row at time t may affect results with the same ``key``
    from t to t + ``reach`` seconds; a negative ``reach`` affects earlier results. Both tables are
    partitioned by day.
    """

    evidence: Table
    result: Table
    key: str
    reach: int
    summarise: Step
    derive: Step

    def __call__(self, load: Load, batch_df: DataFrame) -> None:
        """Append the summarised batch to ``evidence`` and recompute the keys and days it can affect.

        Their previous results are replaced, which retracts any that the new rows invalidate. Days
        with mostly new data are fully recomputed from their files. Other days are patched by key.
        """
        added = load.append(self.evidence, self.summarise(batch_df))
        days = expand_days(added.days(self.evidence), self.reach)
        if not days:
            return
        mostly_new_days = {
            day
            for day in added.days(self.evidence)
            if added.size(self.evidence, day)
            >= _FULL_DAY_RECOMPUTE_RATIO * load.size(self.evidence, day)
        }
        existing_days = load.days(self.evidence) - mostly_new_days
        full_days = mostly_new_days | (days - expand_days(existing_days, self.reach))
        if patch_days := days - full_days:
            result_df = self._derive_with_patches(load, added, full_days, patch_days)
        else:
            result_df = self._derive_whole(load, full_days)
        load.replace(self.result, result_df, days)

    def _derive_whole(self, load: Load, days: set[date]) -> DataFrame:
        """Recompute all results for ``days``."""
        input_df = load.read(self.evidence, expand_days(days, -self.reach))
        result_df = self.derive(input_df.filter(self._reaches(days)))
        return result_df.filter(on_days(self.result.by_day, days))

    def _derive_with_patches(
        self, load: Load, added: Snapshot, full_days: set[date], patch_days: set[date]
    ) -> DataFrame:
        """Compute both sets of days, reusing stored results for unaffected keys on ``patch_days``."""
        added_df = added.read(self.evidence, expand_days(patch_days, -self.reach))
        scope = materialize(
            self._scope(added_df.filter(self._reaches(patch_days))), "scope"
        )

        candidate_df = load.read(
            self.evidence, expand_days(full_days | patch_days, -self.reach) - full_days
        )
        is_required = F.col("affected").isNotNull() | self._reaches(full_days)
        required_df = (
            self._mark(candidate_df, self.evidence, scope)
            .filter(is_required)
            .drop("affected")
        )
        input_df = load.read(self.evidence, full_days).unionByName(
            materialize(required_df, "context")
        )

        recomputed_df = self.derive(input_df).withColumn("fresh", F.lit(True))
        existing_df = load.read(self.result, patch_days).withColumn(
            "fresh", F.lit(False)
        )
        combined_df = self._mark(
            recomputed_df.unionByName(existing_df),
            self.result,
            scope.filter("affected"),
        )
        is_recomputed = F.col("affected").isNotNull() | on_days(
            self.result.by_day, full_days
        )
        return combined_df.filter(F.col("fresh") == is_recomputed).drop(
            "fresh", "affected"
        )

    def _reaches(self, days: set[date]) -> Column:
        """Return a predicate for input rows that can affect results on any of ``days``."""
        time_col = self.evidence.by_day
        stride = DAY_SECONDS if self.reach > 0 else -DAY_SECONDS
        offsets = (*range(0, self.reach, stride), self.reach)
        return reduce(
            or_,
            (
                on_days(f"{time_col} + INTERVAL {offset} SECONDS", days)
                for offset in offsets
            ),
        )

    def _scope(self, added: DataFrame) -> DataFrame:
        """Return each key's days to recompute (flagged ``affected``) and the input days they need."""
        time_col = self.evidence.by_day
        event_day, boundary_day = (
            f"unix_date(CAST({time_col} + INTERVAL {seconds} SECONDS AS date))"
            for seconds in (0, self.reach)
        )
        days = f"explode(sequence({event_day} - ({max_day_offset(self.reach)}), {boundary_day})) AS day"
        is_affected = f"day BETWEEN least({event_day}, {boundary_day}) AND greatest({event_day}, {boundary_day})"
        return (
            added.selectExpr("*", days)
            .groupBy(self.key, F.expr("date_from_unix_date(day) AS key_day"))
            .agg(F.expr(f"bool_or({is_affected}) AS affected"))
        )

    def _mark(self, df: DataFrame, table: Table, scope: DataFrame) -> DataFrame:
        """Left join ``scope`` on key and day to add ``affected``, which is null for unmatched rows."""
        dated_df = df.withColumn("key_day", day_of(table.by_day))
        return skew_join(dated_df, scope, [self.key, "key_day"], "left").drop("key_day")
