"""Feature expressions shared across models."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_amount() -> Column:
    """Return the log-scaled absolute transaction amount.

    The result is cast to decimal so that sums, and scores derived from them, do not depend on row
    order.
    """
    return F.expr("CAST(log1p(abs(amt)) AS decimal(8,5))")


def shrunk_mean(sum_col: str, count_col: str, prior: str, prior_rows: int) -> Column:
    """Return a group's mean, shrunk towards ``prior`` with a pseudocount of ``prior_rows``."""
    weight = f"coalesce({count_col}, 0) + {prior_rows}"
    return F.expr(
        f"(coalesce(double({sum_col}), 0) + {prior_rows} * double({prior})) / ({weight})"
    )
