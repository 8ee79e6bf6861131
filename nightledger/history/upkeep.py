"""Validate and repair the validity intervals of SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.versions import INTERVAL_COLUMNS, is_open
from nightledger.operators.ordered import RunningAggregator, run_in_key_order
from nightledger.operators.rows import quoted, unique_column_name
from nightledger.operators.scd import set_effective_to


def recompute_effective_to(history: DataFrame, key: str) -> DataFrame:
    """Set each version's ``effective_to`` to just before its key's next ``effective_from``.

    The original value is kept in ``stored_to``. Versions with a null key or start keep their end.
    """
    versions = history.withColumn("stored_to", F.col("effective_to"))
    has_key_and_start = F.expr(
        f"{quoted(key)} IS NOT NULL AND effective_from IS NOT NULL"
    )
    key_alias = unique_column_name(versions, "entity")
    renamed = versions.filter(has_key_and_start).withColumnRenamed(key, key_alias)
    recomputed = set_effective_to(renamed, [key_alias]).toDF(*versions.columns)
    return recomputed.union(versions.filter(~has_key_and_start))


def find_timeline_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with gaps, overlaps, invalid intervals or not exactly one open version."""
    is_valid_interval = "effective_from <= effective_to"

    def count_violations(
        versions: DataFrame, aggregate_preceding: RunningAggregator
    ) -> DataFrame:
        stats_by_start = versions.groupBy(*keys, "effective_from").agg(
            F.expr("count(*) AS versions"),
            F.count_if(is_open()).alias("open_versions"),
            F.expr(f"count_if({is_valid_interval}) AS sound"),
            F.expr(f"max(effective_to) FILTER (WHERE {is_valid_interval}) AS sound_to"),
        )
        # When valid intervals share a start time, all but the first always count as overlaps.
        overlap_count = "IF(sound = 0, 0, sound - IF(effective_from <= reach, 0, 1))"
        has_gap = "sound > 0 AND effective_from > reach + INTERVAL 1 SECOND"
        return (
            aggregate_preceding(
                stats_by_start, ["effective_from"], reach=(F.max, "sound_to")
            )
            .groupBy(*keys)
            .agg(
                F.expr("sum(versions) AS versions"),
                F.expr("sum(open_versions) AS open_versions"),
                F.expr("sum(versions - sound) AS bad_intervals"),
                F.expr(f"sum({overlap_count}) AS overlap_count"),
                F.expr(f"count_if({has_gap}) AS gap_count"),
            )
        )

    intervals = history.dropna(subset=list(keys)).select(*keys, *INTERVAL_COLUMNS)
    has_violations = (
        "open_versions != 1 OR bad_intervals + overlap_count + gap_count > 0"
    )
    return run_in_key_order(intervals, keys, count_violations).filter(has_violations)
