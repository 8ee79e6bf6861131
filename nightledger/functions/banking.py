"""Column expressions for transactions, clients and documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"
NIGHT_ENDS_AT_HOUR = 6

# Sort order for a card's attempts. The trailing columns break ties within a second, nulls first.
ATTEMPT_ORDER = ("trans_date", "trans_id", "amt", "oper_result")


def is_success() -> Column:
    """Return whether a transaction succeeded, using an exact, null-safe comparison."""
    return F.expr("oper_result <=> 'SUCCESS'")


def is_failure() -> Column:
    """Return whether a transaction's result is anything other than success, including null."""
    return F.expr("oper_result IS DISTINCT FROM 'SUCCESS'")


def has_card_and_time() -> Column:
    """Return whether a transaction has a non-null card number and timestamp."""
    return F.expr("card_num IS NOT NULL AND trans_date IS NOT NULL")


def is_night() -> Column:
    """Return whether a transaction occurred between midnight and ``NIGHT_ENDS_AT_HOUR``."""
    return F.expr(f"hour(trans_date) < {NIGHT_ENDS_AT_HOUR}")


def sum_money(amount: Column | str = "amt", where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows that satisfy ``where``, returning zero if there are none."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def full_name() -> Column:
    """Concatenate last name, first name and patronymic. A null first name leaves two spaces."""
    return F.expr("rtrim(concat_ws('', last_name, ' ', first_name, ' ', patronymic))")


def expired_by(valid_to: str, as_of: str) -> Column:
    """Return whether a document had expired by ``as_of``.

    The ``valid_to`` date is inclusive, and null means the document never expires.
    """
    return F.expr(f"coalesce({valid_to} < CAST({as_of} AS date), false)")
