"""Spreadsheet feeds, decoded in parallel with one file as the unit of work.

A sheet holds at most 1,048,576 rows, which bounds memory use per task. This is the only place
where Python runs on executors; type casting and date conversion are left to Spark.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.functions.feeds import (
    parse_file_date,
    is_new_listing,
    serial_to_timestamp,
)
from nightledger.sources import xlsx

# Columns A to D of a terminal workbook. A blacklist has the entry date in A, the passport in B.
TERMINAL_LAYOUT = ("terminal_id", "terminal_type", "terminal_city", "terminal_address")

_SHEET_ROW_SCHEMA = (
    "row_no int, cells array<string>, is_number array<boolean>, problem string"
)
_DECODED_COLUMNS = ("cells", "is_number", "problem")

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def filter_feed_workbooks(files: DataFrame, feed: str) -> DataFrame:
    """Return the feed's ``.xlsx`` files with non-null content, regardless of file date."""
    name = F.col("file_name")
    return files.filter(
        F.isnotnull("content") & name.startswith(feed) & name.endswith(".xlsx")
    )


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode each file's first sheet into data rows, preserving the file's other columns.

    A missing, empty or corrupt workbook yields a single row with the error in ``problem``.
    """
    # Spark sizes its splits for far cheaper work than decoding XML, which can leave cores idle.
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        files = files.repartition(parallelism)
    schema = StructType(
        [*files.drop("content").schema, *StructType.fromDDL(_SHEET_ROW_SCHEMA)]
    )
    return files.mapInArrow(
        partial(xlsx.decode_batches, width=len(TERMINAL_LAYOUT)), schema
    )


def unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the error in ``problem``."""
    return decoded.filter("problem IS NOT NULL").drop("row_no", "cells", "is_number")


def terminal_rows(decoded: DataFrame) -> DataFrame:
    """Map decoded cells to terminal columns, preserving the text verbatim."""
    columns = {
        name: F.get("cells", position) for position, name in enumerate(TERMINAL_LAYOUT)
    }
    return (
        decoded.filter("problem IS NULL").withColumns(columns).drop(*_DECODED_COLUMNS)
    )


def blacklist_rows(decoded: DataFrame) -> DataFrame:
    """Map decoded cells to blacklist columns. ``is_new`` flags entries new as of the file date."""
    return (
        decoded.filter("coalesce(get(cells, 0), get(cells, 1)) IS NOT NULL")
        .withColumn(
            "serial", F.expr("IF(is_number[0], try_cast(cells[0] AS double), NULL)")
        )
        .withColumns(
            {
                "entry_ts": serial_to_timestamp("serial"),
                "passport_num": F.get("cells", 1),
                "file_dt": parse_file_date("file_name"),
            }
        )
        .withColumn("is_new", is_new_listing())
        .drop("serial", *_DECODED_COLUMNS)
    )
