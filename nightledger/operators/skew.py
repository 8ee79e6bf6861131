"""Data skew handling: detect hot keys and distribute their rows across tasks.

The thresholds below only select between two exact execution plans; they never affect results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.rows import create_small_df
from nightledger.storage.scratch import materialize

Step = Callable[[DataFrame], DataFrame]

MAX_WINDOW_ROWS = "spark.nightledger.maxWindowRows"
MAX_GROUP_ROWS = "spark.nightledger.maxGroupRows"
ROWS_PER_TASK = "spark.nightledger.rowsPerTask"

# Maximum number of hot keys to collect and inline in the plan; larger sets use a scratch table.
_MAX_LISTED_KEYS = 1000
# Minimum expected number of sampled rows for a key at the limit.
_MIN_SAMPLE_ROWS = 1000
# Adaptive query execution (AQE) further splits any salt bucket that is still too large.
_SALT_BUCKETS = 64
_ALL_PARTITIONS = 2**31 - 1


def window_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may sort and scan."""
    return int(spark.conf.get(MAX_WINDOW_ROWS, "100000"))


def group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key to collect into an array or scan as join candidates."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "256"))


def task_count(spark: SparkSession, total_rows: int) -> int | None:
    """Return the task count for sorting or grouping ``total_rows``, or None if one is enough."""
    tasks = -(-total_rows // int(spark.conf.get(ROWS_PER_TASK, "500000")))
    return max(tasks, spark.sparkContext.defaultParallelism) if tasks > 1 else None


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let Spark choose the count if None.

    Spark never exceeds the session's shuffle partition setting, so partition size then grows with
    the input.
    """
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


@dataclass(frozen=True)
class HotKeys:
    """The keys whose row counts exceed a limit, with those counts. Falsy if there are none.

    For a small set of single-column string keys, ``listed`` holds the values so that they can be
    matched without a join. ``total_rows`` is the table's row count from the same (possibly
    sampled) scan, or 0 if it is within the limit.
    """

    keys: tuple[str, ...] = ()
    found: DataFrame | None = None
    listed: tuple[str, ...] = ()
    total_rows: int = 0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], limit: int) -> HotKeys:
        """Find non-null keys with more than ``limit`` rows. Runs a job over the key columns only.

        Limits up to a thousand are checked exactly. Larger limits use a random sample, which is
        accurate to within a few percent and avoids most of the shuffle. In both cases the result
        only selects an execution plan, and every row is still processed.
        """
        return cls.find_each(df, [keys], limit)[0]

    @classmethod
    def find_each(
        cls, df: DataFrame, key_sets: Sequence[Sequence[str]], limit: int
    ) -> list[HotKeys]:
        """Find hot keys for several sets of key columns in a single scan. See ``find``."""
        columns = list(dict.fromkeys(name for keys in key_sets for name in keys))
        scale_factor = max(limit // _MIN_SAMPLE_ROWS, 1)
        keys_df = df.select(*columns)
        if scale_factor > 1:
            keys_df = keys_df.sample(1 / scale_factor, seed=0)
        key_counts = keys_df.groupingSets([*key_sets, []], *columns).agg(
            F.expr(f"count(*) * {scale_factor} AS count"),
            F.grouping_id().alias("_key_set"),
        )
        hot_counts = key_counts.filter(f"count > {limit}")
        # The empty grouping set adds a grand total row, which has the highest count.
        top_rows = hot_counts.orderBy(F.desc("count")).take(_MAX_LISTED_KEYS + 2)
        total = top_rows[0]["count"] if top_rows else 0
        materialized = (
            materialize(hot_counts, "hot-keys")
            if len(top_rows) > _MAX_LISTED_KEYS + 1
            else None
        )

        def build_hot_keys(keys: tuple[str, ...]) -> HotKeys:
            grouping_id = sum(
                1 << bit for bit, name in enumerate(columns[::-1]) if name not in keys
            )
            fields = [*keys, "count"]
            if materialized is not None:
                found = (
                    materialized.filter(f"_key_set = {grouping_id}")
                    .select(*fields)
                    .dropna()
                )
                return cls(keys, None if found.isEmpty() else found, total_rows=total)
            key_rows = (
                [row[name] for name in fields]
                for row in top_rows
                if row["_key_set"] == grouping_id
            )
            if not (
                non_null_rows := [values for values in key_rows if None not in values]
            ):
                return cls(keys, total_rows=total)
            found = create_small_df(
                df.sparkSession, non_null_rows, hot_counts[fields].schema
            )
            is_string_key = len(keys) == 1 and isinstance(non_null_rows[0][0], str)
            return cls(
                keys,
                found,
                tuple(values[0] for values in non_null_rows if is_string_key),
                total,
            )

        return [build_hot_keys(tuple(keys)) for keys in key_sets]

    def __bool__(self) -> bool:
        return self.found is not None

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows with a hot key."""
        return skew_join(df, self.found, list(self.keys), "left_semi")

    def mark(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``_hot`` column that is null unless the ``keys`` columns match a hot key."""
        if not self:
            return df.withColumn("_hot", F.lit(None))
        if self.listed:
            return df.withColumn(
                "_hot", F.when(F.col(keys[0]).isin(*self.listed), True)
            )
        return skew_join(df, self.found.toDF(*keys, "_hot"), list(keys), "left")

    def pairs_with(self, df: DataFrame) -> int:
        """Estimate the number of candidate pairs when joining ``df`` to the hot keys' rows."""
        if not self:
            return 0
        match_counts = skew_join(df.select(*self.keys), self.found, list(self.keys))
        return match_counts.groupBy().sum("count").first()[0] or 0

    def route(self, df: DataFrame, ordinary: Step, hot: Step) -> DataFrame:
        """Apply ``hot`` to hot-key rows and ``ordinary`` to the rest, then union the results."""
        if not self:
            return ordinary(df)
        non_hot_df = skew_join(df, self.found, list(self.keys), "left_anti")
        return ordinary(non_hot_df).unionByName(hot(self.among(df)))

    def salted_join(
        self,
        left: DataFrame,
        salt_by: str,
        right: DataFrame,
        right_keys: Sequence[str],
        on: Column,
        how: str,
    ) -> DataFrame:
        """Run an inner or any left join, salting the hot keys of ``left`` to distribute them.

        Each row's salt is a hash of its ``salt_by`` value, so partitioning is deterministic across
        task retries. Matching rows in ``right`` are replicated to every salt bucket.
        """
        if not self:
            return skew_join(left, right, on, how)

        def with_salt(df: DataFrame, keys: Sequence[str], salt_sql: str) -> DataFrame:
            return self.mark(df, keys).selectExpr(*df.columns, salt_sql)

        num_salts = f"nvl2(_hot, {_SALT_BUCKETS}, 1)"
        salted = with_salt(
            left, self.keys, f"pmod(hash({salt_by}), {num_salts}) AS _salt"
        )
        replicated = with_salt(
            right, right_keys, f"explode(sequence(0, {num_salts} - 1)) AS _copy"
        )
        joined = skew_join(salted, replicated, on & F.expr("_salt = _copy"), how)
        return joined.drop("_salt", "_copy")


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join two DataFrames so that AQE can always split the skewed partitions of ``left``.

    Spark splits a skewed join partition only if both inputs come directly from a shuffle and no
    later step reuses the join's partitioning. An aggregation on the join key, before or after the
    join, silently disables this optimization. A ``coalesce`` that keeps every partition moves no
    data but hides the partitioning from the planner, which re-enables it. Small inputs are still
    broadcast when their runtime size allows.
    """
    joined = left.coalesce(_ALL_PARTITIONS).join(
        right.coalesce(_ALL_PARTITIONS), on, how
    )
    return joined.coalesce(_ALL_PARTITIONS)


def spread_join(
    left: DataFrame, right: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Detect the hot keys of ``left``, then run a salted inner or left join on ``key``."""
    hot_keys = HotKeys.find(left, [key], window_limit(left.sparkSession))
    renamed_right = right.withColumnRenamed(key, "_key")
    on = F.expr(f"{key} = _key")
    return hot_keys.salted_join(left, salt_by, renamed_right, ["_key"], on, how).drop(
        "_key"
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Anti-join ``left`` with ``right`` on all columns of ``right``, using null-safe equality.

    ``right`` should be deduplicated, because Spark cannot split that side of an anti-join.
    """
    condition = " AND ".join(f"{name} <=> _known_{name}" for name in right.columns)
    renamed_right = right.toDF(*(f"_known_{name}" for name in right.columns))
    return skew_join(left, renamed_right, F.expr(condition), "left_anti")
