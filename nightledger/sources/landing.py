"""List and classify files in landing folders, and determine which days are ready to load."""

from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.feeds import (
    FEED_EXTENSIONS,
    parse_file_date,
    parse_feed_name,
)
from nightledger.operators.rows import create_small_df

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """List the files directly inside ``folders`` (globs allowed), with their folder paths.

    Contents are read only if the ``content`` column is used. Spark skips empty files, so an empty
    file counts as a missing feed and prevents its day from loading.
    """
    return _as_entries(spark.read.format("binaryFile").load(list(folders)))


def list_all_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Like ``list_files``, but include empty files, which Spark indexes but does not scan."""
    files_df = (
        spark.read.format("binaryFile").load(list(folders)).select("path", "content")
    )
    indexed_files = [
        (unquote(uri).replace(":///", ":/", 1), b"") for uri in files_df.inputFiles()
    ]
    empty_files_df = create_small_df(spark, indexed_files, files_df.schema).join(
        files_df.select("path"), "path", "left_anti"
    )
    return _as_entries(files_df.union(empty_files_df))


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a streaming DataFrame of the files arriving in ``folder``, without their contents."""
    files_df = spark.readStream.format("binaryFile").schema(_BINARY_FILE).load(folder)
    return _as_entries(files_df).drop("content")


def classify_files(entries_df: DataFrame) -> DataFrame:
    """Add ``feed``, ``file_dt`` and ``status`` columns to a file listing.

    An entry is *ignored* unless it is a file whose name has a known feed and a valid date. For each
    folder, feed and date, the file whose name sorts last is *chosen* and the rest are *shadowed*.
    """
    parsed_df = entries_df.withColumns(
        {"feed": parse_feed_name("file_name"), "file_dt": parse_file_date("file_name")}
    )
    is_feed_file = "is_file AND feed IS NOT NULL AND file_dt IS NOT NULL"
    parsed_df = parsed_df.withColumns(
        {
            name: F.expr(f"IF({is_feed_file}, {name}, NULL)")
            for name in ("feed", "file_dt")
        }
    )
    # Salt ignored entries by file name to avoid skew when a folder has many unrecognised files.
    salt = F.expr("IF(feed IS NULL, file_name, NULL)")
    feed_day_window = Window.partitionBy("folder", "feed", "file_dt", salt)
    status = (
        F.when(F.isnull("feed"), "ignored")
        .when(F.col("file_name") == F.max("file_name").over(feed_day_window), "chosen")
        .otherwise("shadowed")
    )
    return parsed_df.withColumn("status", status)


def check_day_readiness(manifest_df: DataFrame, mark: date | None) -> DataFrame:
    """Assign a load status to each folder and day, given the output of ``classify_files``.

    History must be built in order, so a day missing a feed is *incomplete* and every later day is
    *blocked*. Of the rest, days at or before the watermark are *already_loaded*, and the others are
    *admitted* and numbered in ``load_order``. A day with no files does not block later days.
    """
    missing_feeds = F.array_except(
        F.lit(sorted(FEED_EXTENSIONS)), F.collect_set("feed")
    )
    days_df = (
        manifest_df.filter("feed IS NOT NULL")
        .groupBy("folder", "file_dt")
        .agg(F.array_join(missing_feeds, ",").alias("missing"))
    )
    cumulative_window = Window.partitionBy("folder").orderBy("file_dt")
    is_incomplete = F.expr("missing != ''")
    status = (
        F.when(is_incomplete, "incomplete")
        .when(F.bool_or(is_incomplete).over(cumulative_window), "blocked")
        .when(_at_or_before_watermark(mark), "already_loaded")
        .otherwise("admitted")
    )
    is_admitted = F.expr("status = 'admitted'")
    load_order = F.when(
        is_admitted, F.count_if(is_admitted).over(cumulative_window)
    ).cast("int")
    return days_df.withColumn("status", status).withColumn("load_order", load_order)


def _as_entries(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.lit(True).alias("is_file"),
        "content",
    )


def _at_or_before_watermark(mark: date | None) -> Column:
    return F.lit(False) if mark is None else F.expr(f"file_dt <= DATE '{mark}'")
