"""Column expressions for parsing daily feed file names and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.clock import DAY_SECONDS

TRANSACTIONS_FEED = "transactions"
BLACKLIST_FEED = "passport_blacklist"
TERMINALS_FEED = "terminals"

# The three files of a business day are named <feed><any one character><DDMMYYYY><extension>.
FEED_EXTENSIONS = {
    TRANSACTIONS_FEED: ".txt",
    BLACKLIST_FEED: ".xlsx",
    TERMINALS_FEED: ".xlsx",
}
FILE_DAY_FORMAT = "ddMMyyyy"

# Eight digits, excluding the year 0000, which Spark would otherwise accept.
_DAY_DIGITS = "([0-9]{4}(?!0000)[0-9]{4})"

# Excel serial dates for 0001-01-01 and the day after 9999-12-31.
_SERIAL_RANGE = (-693_593, 2_958_466)


def parse_feed_name(file_name: Column | str) -> Column:
    """Return the feed whose pattern matches a file name, or null. The date is not validated."""
    return F.coalesce(
        *(
            F.when(
                F.regexp_like(
                    file_name, F.lit(rf"(?s)\A{feed}.[0-9]{{8}}\{extension}\z")
                ),
                feed,
            )
            for feed, extension in FEED_EXTENSIONS.items()
        )
    )


def parse_file_date(file_name: Column | str) -> Column:
    """Parse the date just before the file extension, returning null if it is invalid."""
    digits = F.regexp_extract(file_name, rf"{_DAY_DIGITS}\.[a-z]+\z", 1)
    return F.try_to_date(digits, FILE_DAY_FORMAT)


def serial_to_timestamp(column: str) -> Column:
    """Convert an Excel serial date (days since 1899-12-30) to a timestamp, to the nearest second.

    Values outside the years 1 to 9999 return null.
    """
    lower_bound, upper_bound = _SERIAL_RANGE
    return F.expr(f"""CASE WHEN {column} >= {lower_bound} AND {column} < {upper_bound}
            THEN TIMESTAMP_NTZ '1899-12-30'
                 + INTERVAL 1 SECOND * floor({column} * {DAY_SECONDS} + 0.5D) END""")


def is_new_listing() -> Column:
    """Return whether a blacklist entry is timestamped exactly at midnight on its file's date.

    Each file is a cumulative snapshot of the blacklist, and only these rows are new.
    """
    return F.expr("coalesce(entry_ts = CAST(file_dt AS timestamp_ntz), false)")
