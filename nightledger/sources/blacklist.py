"""Passport blacklist feed. Each daily file is a cumulative snapshot of the list."""

from pyspark.sql import DataFrame

from nightledger.functions.feeds import is_new_listing


def blacklist_entries(feed_df: DataFrame) -> DataFrame:
    """Return each file's new entries as (``passport_num``, ``entry_dt``), without deduplicating."""
    return feed_df.filter(is_new_listing()).selectExpr(
        "passport_num", "file_dt AS entry_dt"
    )
