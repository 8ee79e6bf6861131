"""Format results for consumers outside Spark."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.model import Dimension
from nightledger.operators.rows import union_all

# Column order for multi-dimension results, following the join path from card to client.
_ATTRIBUTE_ORDER = (
    "card_num",
    "account_num",
    "valid_to",
    "client",
    "client_id",
    "last_name",
    "first_name",
    "patronymic",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
    "terminal_id",
    "terminal_type",
    "terminal_city",
    "terminal_address",
)


def cast_effective_to_as_string(history_df: DataFrame) -> DataFrame:
    """Cast ``effective_to`` to string, since the year 9999 overflows a pandas timestamp."""
    return history_df.withColumn("effective_to", F.expr("CAST(effective_to AS string)"))


def run_for_dimensions(
    spark: SparkSession,
    dimensions: Sequence[Dimension],
    job: Callable[[Dimension], DataFrame],
) -> DataFrame:
    """Run ``job`` per dimension in parallel and union the results, adding a ``dimension`` column."""
    result_dfs = run_in_parallel(
        spark, [partial(job, dimension) for dimension in dimensions]
    )
    combined_df = union_all(
        df.withColumn("dimension", F.lit(dimension.name))
        for dimension, df in zip(dimensions, result_dfs, strict=True)
    )
    leading_cols = [
        "dimension",
        *(name for name in _ATTRIBUTE_ORDER if name in combined_df.columns),
    ]
    return combined_df.selectExpr(
        *leading_cols,
        *(name for name in combined_df.columns if name not in leading_cols)
    )
