"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from nightledger.storage.folder import Folder
from nightledger.storage.warehouse import Warehouse

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty temporary folder accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, on application exit.
    """
    if scope := _scope.get():
        return scope.new_child(label)
    return Folder(spark, _shared_root(spark)).new_child_until_exit(label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit so it does not accumulate in long-running jobs."""
    with Folder(spark, _shared_root(spark)).new_child_for_now("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse in scratch space."""
    return Warehouse(spark, scratch_folder(spark, "site").path("warehouse"))


def materialize(rows: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``rows`` to scratch space as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, lets several branches of
    a plan share one computation, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label).path("rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="nightledger-"))
    return context.getCheckpointDir()
