"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.functions.clock import day_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_or_ddl: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python workers on executors."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that is not already used in ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def trim_text(rows: DataFrame) -> DataFrame:
    """Trim trailing spaces from string columns to remove fixed-width database padding."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns({name: F.rtrim(quoted(name)) for name in string_cols})


def distinct_days(
    rows: DataFrame, column: str, during: Callable[[DataFrame], bool] | None = None
) -> list[date]:
    """Collect the distinct dates in a date or timestamp column, in ascending order.

    The size of the result is bounded by the date range.

    ``during`` is an optional callback whose first action must read all rows, and which returns
    whether there were any. It is run here with an ``Observation`` that collects the dates, which
    avoids a separate scan.
    """
    if during is not None:
        observation = Observation()
        has_rows = during(
            rows.observe(observation, F.collect_set(day_of(column)).alias("days"))
        )
        # Spark discards the observation when it optimizes away an empty plan.
        return sorted(observation.get["days"]) if has_rows else []
    days = rows.where(f"{column} IS NOT NULL").select(day_of(column)).distinct()
    return sorted(day for (day,) in days.collect())
