"""Audit of workbook values that exceed their column width. Such values are loaded untruncated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.feeds import BLACKLIST_FEED, TERMINALS_FEED
from nightledger.sources import workbooks
from nightledger.sources.landing import classify_files

# The widths of the warehouse's text columns, in code points.
TERMINAL_WIDTHS = {
    "terminal_id": 6,
    "terminal_type": 3,
    "terminal_city": 50,
    "terminal_address": 200,
}
BLACKLIST_WIDTHS = {"passport_num": 15}

_FILE_KEY = ("folder", "file_dt")


def audit_workbooks(files: DataFrame) -> DataFrame:
    """Run ``audit_column_lengths`` on the raw workbooks a load would select, decoding each once."""
    manifest = classify_files(files.drop("content")).filter("status = 'chosen'")
    selected_files = files.join(
        manifest.select(*_FILE_KEY, "file_name"), ["folder", "file_name"]
    )
    terminals, blacklist = (
        workbooks.decode_workbooks(
            workbooks.filter_feed_workbooks(selected_files, feed)
        )
        for feed in (TERMINALS_FEED, BLACKLIST_FEED)
    )
    return audit_column_lengths(
        workbooks.terminal_rows(terminals), workbooks.blacklist_rows(blacklist)
    )


def audit_column_lengths(terminals: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Report row, null and overlong counts and max length per folder, file date and column."""
    lengths = _unpivot_lengths(terminals, TERMINAL_WIDTHS).union(
        _unpivot_lengths(blacklist, BLACKLIST_WIDTHS)
    )
    return lengths.groupBy(*_FILE_KEY, "column_name").agg(
        F.expr("count(*) AS rows_read"),
        F.expr("count_if(length IS NULL) AS null_values"),
        F.expr("count_if(length > width) AS overlong_values"),
        F.expr("max(length) AS max_length"),
    )


def _unpivot_lengths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {width}, length({name})" for name, width in widths.items()
    )
    stack_expr = f"stack({len(widths)}, {stack_args}) AS (column_name, width, length)"
    return df.selectExpr(*_FILE_KEY, stack_expr)
