"""Incremental extracts from source tables that hold only current state."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from nightledger.functions.clock import round_to_second
from nightledger.functions.versions import (
    CHANGE_TIMESTAMP_COLUMNS,
    VERSION_COLUMNS,
    source_change_timestamp,
    changed_after,
)
from nightledger.model import Dimension
from nightledger.operators.rows import quoted, trim_text, unique_column_name

# Returns a dimension's source table, for example `BankData.source` or `Database.source`.
Source = Callable[[Dimension], DataFrame]


def changed_rows(
    table: DataFrame, dimension: Dimension, mark: datetime | None = None
) -> DataFrame:
    """Return rows changed after the watermark (all rows if None), using history column names.

    Strings are right-trimmed. The two change timestamps are combined into a final ``start_dt``
    column, rounded to seconds. Name collisions never drop an attribute: an underscore is appended to
    ``start_dt`` if it matches an attribute, and to an attribute if it matches an SCD metadata column.
    """
    changed_df = table.filter(changed_after(table, mark))
    normalized_df = trim_text(changed_df).withColumnsRenamed(dict(dimension.renames))
    attribute_cols = [
        F.col(quoted(name)).alias(
            unique_column_name(normalized_df, name.lower())
            if name.lower() in VERSION_COLUMNS
            else name
        )
        for name in normalized_df.drop(*CHANGE_TIMESTAMP_COLUMNS).columns
    ]
    start_ts = round_to_second(source_change_timestamp())
    return normalized_df.select(
        *attribute_cols, start_ts.alias(unique_column_name(normalized_df, "start_dt"))
    )


def measure_changes(table: DataFrame, mark: datetime | None) -> Row:
    """Summarise changes after ``mark``: count (``rows``) and max timestamp (``exact``, ``rounded``)."""
    max_ts = F.max(source_change_timestamp())
    stats_df = table.filter(changed_after(table, mark)).select(
        F.count("*").alias("rows"),
        max_ts.alias("exact"),
        round_to_second(max_ts).alias("rounded"),
    )
    return stats_df.first()


def present_keys(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Return every row's right-trimmed key. Keys absent from the result have been deleted."""
    return trim_text(table.select(quoted(dimension.source_key))).toDF(dimension.key)


def null_key_rows(table: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the unmodified rows with a null key, which cannot be loaded into history."""
    return table.filter(F.isnull(quoted(dimension.source_key)))
