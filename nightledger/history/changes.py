"""Derive change logs from consecutive SCD Type 2 versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.clock import plus_seconds
from nightledger.functions.versions import is_live
from nightledger.operators.rows import union_all
from nightledger.operators.skew import skew_join


def get_attribute_changes(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the distinct old and new values, as strings, of each attribute a version changed.

    A version's predecessors end one second before it starts. Both sides are deduplicated before
    the join, so duplicate versions do not cause fan-out.
    """
    join_keys = [key, "changed_at"]
    old_versions = history.withColumn("changed_at", plus_seconds("effective_to", 1))
    new_versions = history.withColumn("changed_at", F.col("effective_from"))
    stack_args = ", ".join(f"'{name}', CAST({name} AS string)" for name in attributes)

    def unpivot_matched(
        df: DataFrame, other: DataFrame, value_column: str
    ) -> DataFrame:
        matched = skew_join(
            df, other.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        unpivot_expr = (
            f"stack({len(attributes)}, {stack_args}) AS (attribute, {value_column})"
        )
        return matched.selectExpr(*join_keys, unpivot_expr).distinct()

    old = unpivot_matched(old_versions, new_versions, "old_value")
    new = unpivot_matched(new_versions, old_versions, "new_value")
    joined = skew_join(old, new, [*join_keys, "attribute"])
    return joined.filter("old_value IS DISTINCT FROM new_value")


def get_change_timestamps(history: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return distinct (key, ``changed_at``) pairs where a live version changed ``attribute``."""

    def select_values(
        versions: DataFrame, changed_at: Column, is_new: bool
    ) -> DataFrame:
        columns = (key, changed_at, F.struct(attribute), F.lit(is_new))
        return versions.select(*columns).toDF(key, "changed_at", "value", "is_new")

    keyed_versions = history.filter(f"{key} IS NOT NULL")
    old_and_new = [
        select_values(keyed_versions, plus_seconds("effective_to", 1), is_new=False),
        select_values(
            keyed_versions.filter(is_live()), F.col("effective_from"), is_new=True
        ),
    ]
    # A change requires both old and new rows, with at least two distinct values among them.
    changed_expr = "min(is_new) != max(is_new) AND min(value) != max(value) AS changed"
    return (
        union_all(old_and_new)
        .filter("changed_at IS NOT NULL")
        .groupBy(key, "changed_at")
        .agg(F.expr(changed_expr))
        .filter("changed")
        .drop("changed")
    )
