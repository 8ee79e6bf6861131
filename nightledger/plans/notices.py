"""Notices listing every file and day skipped during ingestion, for landing folder operators.

Notices are stored as Parquet in ``<warehouse>.notices``, a sibling directory of the warehouse.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.rows import union_all
from nightledger.storage.folder import Folder
from nightledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

INBOX_NOTICES = "inbox"
BRANCH_NOTICES = "branches"

_NOTICE_SCHEMA = (
    "noticed_at timestamp_ntz, folder string, file_name string, file_dt date, status string, "
    "missing string"
)


def write_notices(
    warehouse: Warehouse, kind: str, manifest: DataFrame, held: DataFrame
) -> None:
    """Write a notice for each ignored or shadowed file in ``manifest`` and each day in ``held``."""
    skipped_files_df = manifest.filter("status != 'chosen'").select(
        "folder", "file_name", "file_dt", "status"
    )
    notices_df = union_all(
        [skipped_files_df, held.select("folder", "file_dt", "status", "missing")]
    )
    path = _notices_folder(warehouse, kind).new_child("run").path("rows")
    notices_df.withColumn("noticed_at", F.localtimestamp()).write.parquet(path)
    written_df = warehouse.spark.read.schema(_NOTICE_SCHEMA).parquet(path)
    for status, count in written_df.groupBy("status").count().collect():
        level = (
            logging.INFO if status in ("ignored", "already_loaded") else logging.WARNING
        )
        log.log(level, "Not loaded, as %s: %d, listed in %s", status, count, path)


def read_notices(warehouse: Warehouse, kind: str) -> DataFrame:
    """Read notices from all runs, identified by ``noticed_at``. Day notices have no ``file_name``."""
    reader = warehouse.spark.read.schema(_NOTICE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(_notices_folder(warehouse, kind).location)


def _notices_folder(warehouse: Warehouse, kind: str) -> Folder:
    return Folder(
        warehouse.spark, f"{warehouse.root.location.rstrip('/')}.notices"
    ).child(kind)
