"""The transaction feed: semicolon-separated text with decimal commas and no quoting.

Files are read as text and split here instead of by the CSV reader. This preserves each invalid
line verbatim with its rejection reason, and avoids the CSV reader parsing ``1046,40`` as 104640.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.feeds import FILE_DAY_FORMAT, TRANSACTIONS_FEED
from nightledger.model import TRANSACTION_COLUMNS


class Field(NamedTuple):
    """The column name, data type and maximum length of a delimited field."""

    name: str
    type: str = "string"
    max_length: int | None = None


# Fields are mapped by position. Column names in the header are ignored.
LINE_LAYOUT = (
    Field("trans_id", max_length=11),
    Field("trans_date", "timestamp_ntz"),
    Field("amt", "decimal(18,2)"),
    Field("card_num", max_length=20),
    Field("oper_type", max_length=8),
    Field("oper_result", max_length=8),
    Field("terminal", max_length=6),
)
SEPARATOR = ";"
HEADER_SECOND_FIELD = "transaction_date"
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
AMOUNT_PATTERN = r"\A(-?\d{1,16}(,\d{1,2})?)?\z"

_TEXT_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"{{{TRANSACTIONS_FEED}?{'[0-9]' * 8},part-*}}.txt",
}


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read transaction files as (``file_dt``, ``line``). Large files are split across tasks."""
    return _with_file_date(spark.read.options(**_TEXT_OPTIONS).text(list(paths)))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream (``file_dt``, ``line``) from transaction files landing anywhere under ``folder``."""
    return _with_file_date(spark.readStream.options(**_TEXT_OPTIONS).text(folder))


def write_lines(lines: DataFrame, folder: str, subfolders: Sequence[str] = ()) -> None:
    """Write lines as daily transaction files, each a folder of part files, for ``read_lines``.

    ``subfolders`` lists additional partition columns.
    """
    file_name = f"concat('{TRANSACTIONS_FEED}_', date_format(file_dt, '{FILE_DAY_FORMAT}'), '.txt')"
    files = lines.selectExpr(*subfolders, f"{file_name} AS file", "line")
    files.write.partitionBy(*subfolders, "file").text(folder, lineSep="\r\n")


def split_text_files(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into lines with a 1-based ``line_no``.

    A byte-order mark and CRLF are allowed. A missing, empty or non-UTF-8 file yields one null line.
    """
    text = F.expr(
        "IF(length(content) > 0, try_validate_utf8(CAST(content AS string)), NULL)"
    )
    lines = F.split(F.regexp_replace(text, "\\A\ufeff", ""), "\r?\n")
    numbered = files.select("*", F.posexplode_outer(lines).alias("line_no", "line"))
    return numbered.withColumn("line_no", F.expr("line_no + 1")).drop("content")


def check_lines(lines: DataFrame) -> DataFrame:
    """Split lines into string columns, and add a ``skipped`` flag and any rejection ``reason``.

    Headers and empty lines are skipped, and are never rejected.
    """
    fields = {
        field.name: F.expr(f"get(fields, {i})") for i, field in enumerate(LINE_LAYOUT)
    }
    too_long = " OR ".join(
        f"length({field.name}) > {field.max_length}"
        for field in LINE_LAYOUT
        if field.max_length
    )
    reason = f"""CASE
        WHEN skipped THEN NULL
        WHEN size(fields) != {len(LINE_LAYOUT)} THEN 'field_count'
        WHEN NOT trans_date RLIKE r'{TIME_PATTERN}'
            OR try_cast(trans_date AS timestamp_ntz) IS NULL THEN 'bad_time'
        WHEN NOT amt RLIKE r'{AMOUNT_PATTERN}' THEN 'bad_amount'
        WHEN {too_long} THEN 'too_long'
    END"""
    # Exploding a one-element array stops predicate pushdown from inlining and repeating the split.
    split_once = F.explode(F.array(F.split("line", SEPARATOR)))
    return (
        lines.withColumn("fields", split_once)
        .withColumns(fields)
        .withColumn(
            "skipped", F.expr(f"line = '' OR trans_date <=> '{HEADER_SECOND_FIELD}'")
        )
        .withColumn("reason", F.expr(reason))
        .drop("fields")
    )


def valid_transactions(checked_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid lines as typed transactions, with ``load_dt`` and ``extra_cols``."""
    field_exprs = {field.name: f"nullif({field.name}, '')" for field in LINE_LAYOUT}
    field_exprs["amt"] = f"replace({field_exprs['amt']}, ',', '.')"
    types = {field.name: field.type for field in LINE_LAYOUT}
    casts = (
        f"try_cast({field_exprs[name]} AS {types[name]}) AS {name}"
        for name in TRANSACTION_COLUMNS
    )
    valid_lines = checked_lines.filter("NOT skipped AND reason IS NULL")
    return valid_lines.selectExpr(*casts, "file_dt AS load_dt", *extra_cols)


def rejected_lines(checked_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return invalid lines verbatim, with their file date and first rejection reason."""
    return checked_lines.filter("reason IS NOT NULL").select(
        *extra_cols, "file_dt", "reason", "line"
    )


def _with_file_date(raw_lines: DataFrame) -> DataFrame:
    """Parse ``file_dt`` from the file name, or from the parent folder name for part files.

    This runs for every line, so a regular expression would cost more than all the other parsing.
    """
    folder = "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    name = (
        f"IF(startswith(_metadata.file_name, 'part-'), {folder}, _metadata.file_name)"
    )
    dated_lines = raw_lines.selectExpr(
        f"try_to_date(substr({name}, -12, 8), '{FILE_DAY_FORMAT}') AS file_dt",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    )
    return dated_lines.filter("file_dt >= DATE '0001-01-01'")
