"""Validate raw files and report actionable errors for the sender."""

from pyspark.sql import DataFrame

from nightledger.functions.feeds import TRANSACTIONS_FEED, parse_feed_name
from nightledger.operators.rows import union_all
from nightledger.operators.skew import skew_join
from nightledger.sources.landing import classify_files
from nightledger.sources.transaction_feed import check_lines, split_text_files
from nightledger.sources.workbooks import decode_workbooks, unreadable_workbooks


def find_file_errors(files_df: DataFrame) -> DataFrame:
    """Return every invalid line and unreadable file among the files selected for loading."""
    join_keys = ["folder", "file_name"]
    feed = parse_feed_name("file_name")
    lines_df = check_lines(split_text_files(files_df.filter(feed == TRANSACTIONS_FEED)))
    workbooks_df = decode_workbooks(files_df.filter(feed != TRANSACTIONS_FEED))
    error_dfs = [
        lines_df.filter("line IS NULL OR reason IS NOT NULL"),
        unreadable_workbooks(workbooks_df),
    ]
    chosen_df = classify_files(files_df.drop("content")).filter("status = 'chosen'")
    return skew_join(union_all(error_dfs), chosen_df, join_keys).selectExpr(
        *join_keys,
        "file_dt",
        "line_no",
        "IF(line IS NULL, 'unreadable', reason) AS reason",
        "line"
    )
