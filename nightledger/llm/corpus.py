"""Document table wrapper and checkpointing helpers for corpus-wide operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.rows import unique_column_name
from nightledger.operators.skew import skew_join
from nightledger.storage.scratch import materialize

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_pass(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark clean up its shuffle files.

    Later passes read the checkpoint, so they survive executor loss, and only one pass's shuffle
    files are on disk at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash(df: DataFrame, column: str, count: int) -> DataFrame:
    """Deterministically sample the ``count`` rows whose distinct ``column`` values hash lowest.

    Rows whose hash is well above the expected cutoff are filtered out within their partition, so
    the final task receives a bounded number of rows regardless of the partition count.
    """
    hashed = F.xxhash64(column)
    fraction = (2 * count + 100) / max(df.count(), 1)
    return (
        df.filter(hashed / 2.0**64 + 0.5 <= fraction)
        .orderBy(hashed, column)
        .limit(count)
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with an integer ``doc_id`` and a ``text``, to which results are joined by id.

    Rows with the same id and text count as one document and all get the same results. A row whose
    id is null or maps to several different texts has a null join key (``address``): it is excluded
    from comparisons and gets no results.
    """

    rows: DataFrame
    address: str
    total_bytes: int
    has_repeated_rows: bool

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Build a corpus, scanning ``docs`` once for total size and duplicate or ambiguous ids."""
        id_stats = docs.groupBy("doc_id").agg(
            F.expr("min(xxhash64(text)) != max(xxhash64(text)) AS ambiguous"),
            F.expr("count(*) > 1 AS repeated"),
            F.expr("sum(octet_length(text)) AS bytes"),
        )
        summary = id_stats.selectExpr(
            "bool_or(ambiguous)", "bool_or(repeated)", "sum(bytes)"
        )
        has_ambiguous_ids, has_duplicate_ids, total_bytes = summary.first()
        key_col = unique_column_name(docs, "address")
        join_key = F.col("doc_id").cast("long")
        if has_ambiguous_ids:
            ambiguous_ids = materialize(
                id_stats.filter("ambiguous").select(join_key.alias(key_col)), "ids"
            )
            docs = skew_join(docs, ambiguous_ids, join_key == F.col(key_col), "left")
            join_key = F.when(F.isnull(key_col), join_key)
        return cls(
            docs.withColumn(key_col, join_key),
            key_col,
            total_bytes or 0,
            bool(has_duplicate_ids),
        )

    def texts(self) -> DataFrame:
        """Return one ``doc`` and ``text`` row per document with a non-null join key."""
        texts = self.rows.select(F.col(self.address).alias("doc"), "text").filter(
            "doc IS NOT NULL"
        )
        return texts.distinct() if self.has_repeated_rows else texts

    def with_findings(
        self,
        results: DataFrame,
        build_columns: Callable[[Column], Mapping[str, Column]],
    ) -> DataFrame:
        """Left join ``results`` to the input rows and add or replace columns derived from them.

        ``results`` must have at most one row per ``doc``. ``build_columns`` receives that row as a
        struct, or null if there is no match.
        """
        struct_col = unique_column_name(self.rows, "findings")
        result_structs = results.select(F.struct("*").alias(struct_col))
        joined = skew_join(
            self.rows,
            result_structs,
            F.col(self.address) == F.col(struct_col)["doc"],
            "left",
        )
        return joined.withColumns(dict(build_columns(F.col(struct_col)))).drop(
            struct_col, self.address
        )
