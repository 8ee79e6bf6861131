"""Backfill a streaming job by replaying stored rows.

The rows are staged unchanged in a single parallel write, then moved into a watched directory one
batch at a time. The job restarts from its checkpoint for each batch, as it would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nightledger.sources.transaction_feed import stream_lines, write_lines
from nightledger.storage.folder import Folder
from nightledger.storage.scratch import scratch_folder

StreamingJob = Callable[[DataFrame], StreamingQuery]

DEFAULT_NUM_BATCHES = 3


def replay_days(
    df: DataFrame,
    date_col: Column | str,
    job: StreamingJob,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``df`` through a job in date order, without splitting a day across batches."""
    spark = df.sparkSession
    staging = scratch_folder(spark, "waiting")
    landing = scratch_folder(spark, "landing")
    batched_df = _assign_batches(df, F.unix_date(date_col), num_batches)
    batched_df.write.partitionBy("delivery").parquet(staging.path("rows"))
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    _replay_batches(
        staging.child("rows"), landing, reader.parquet(landing.location), job
    )


def replay_lines(
    lines: DataFrame, job: StreamingJob, num_batches: int = DEFAULT_NUM_BATCHES
) -> None:
    """Replay transaction lines through a job as text files. A daily file may be split into parts."""
    spark = lines.sparkSession
    staging = scratch_folder(spark, "waiting")
    landing = scratch_folder(spark, "landing")
    batched_df = _assign_batches(lines, F.col("line_id"), num_batches)
    write_lines(batched_df, staging.path("rows"), subfolders=["delivery"])
    _replay_batches(
        staging.child("rows"), landing, stream_lines(spark, landing.location), job
    )


def _assign_batches(df: DataFrame, order_col: Column, num_batches: int) -> DataFrame:
    """Assign rows to batches of similar size. Rows with equal ``order_col`` values share a batch."""
    quantiles = [n / num_batches for n in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
    )
    bounds_exceeded = (
        F.when(order_col > bound, 1).otherwise(0) for bound in upper_bounds[:-1]
    )
    return df.withColumn("delivery", sum(bounds_exceeded, F.lit(0)))


def _replay_batches(
    staging: Folder, landing: Folder, stream: DataFrame, job: StreamingJob
) -> None:
    batch_dirs = [name for name in staging.names() if name.startswith("delivery=")]
    for name in sorted(
        batch_dirs, key=lambda name: int(name.removeprefix("delivery="))
    ):
        staging.move(name, landing.path(name))
        job(stream).awaitTermination()
