"""Constants and column expressions for slowly changing dimension (SCD Type 2) history.

A version is valid over the closed interval from ``effective_from`` to ``effective_to``. It is
*open* until a later version closes it, *live* unless it is the *tombstone* of a deleted key, and
*current* when it is both open and live.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.clock import timestamp_literal

OPEN_END = datetime(9999, 12, 31)
LIVE = "N"
DELETED = "Y"
INTERVAL_COLUMNS = ("effective_from", "effective_to")
VERSION_COLUMNS = (*INTERVAL_COLUMNS, "deleted_flg")
CHANGE_TIMESTAMP_COLUMNS = ("create_dt", "update_dt")


def open_end() -> Column:
    """Return the sentinel ``effective_to`` value for open versions."""
    return timestamp_literal(OPEN_END)


def is_open() -> Column:
    """Return whether a version is open-ended."""
    return F.expr(f"effective_to <=> TIMESTAMP_NTZ '{OPEN_END}'")


def is_live() -> Column:
    """Return whether a version is a live record rather than a tombstone."""
    return F.expr(f"deleted_flg = '{LIVE}'")


def is_current() -> Column:
    """Return whether a version is both open and live."""
    return is_open() & is_live()


def source_change_timestamp() -> Column:
    """Return the last-modified ``TIMESTAMP_NTZ`` of a row in a source table updated in place.

    Dates are treated as midnight, and timezone-aware timestamps use the session time zone.
    """
    return F.coalesce(
        *(F.col(name).cast("timestamp_ntz") for name in ("update_dt", "create_dt"))
    )


def changed_after(source: DataFrame, watermark: datetime | None) -> Column:
    """Return whether a row changed strictly after ``watermark``; always true if it is None.

    Written as a disjunction to allow predicate pushdown to a database source. A comparison with
    ``coalesce`` would make Spark fetch the whole table.
    """
    if watermark is None:
        return F.lit(True)
    ltz_columns = {
        name.lower() for name, dtype in source.dtypes if dtype == "timestamp"
    }
    created_after, updated_after = (
        f"{name} > TIMESTAMP_{'LTZ' if name in ltz_columns else 'NTZ'} '{watermark}'"
        for name in CHANGE_TIMESTAMP_COLUMNS
    )
    return F.expr(f"{updated_after} OR (update_dt IS NULL AND {created_after})")
