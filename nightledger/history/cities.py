"""Terminal location history and point-in-time city lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.banking import is_success
from nightledger.functions.versions import is_live
from nightledger.model import TERMINALS
from nightledger.operators.timeline import Timeline


def build_city_timeline(terminals: DataFrame) -> Timeline:
    """Merge terminal versions into continuous periods per known city, ignoring type and address."""
    return _get_versions_with_city(terminals).stays()


def city_ranges(terminals: DataFrame) -> Timeline:
    """Return the ``least_city`` and ``greatest_city`` of each terminal at each point in time.

    They differ only where overlapping versions conflict. This is enough to detect multiple cities
    and avoids the fan-out of joining transactions to the individual cities.
    """
    return _get_versions_with_city(terminals).extremes(
        least_city=(F.min, "terminal_city"), greatest_city=(F.max, "terminal_city")
    )


def with_city(transactions: DataFrame, city_timeline: Timeline) -> DataFrame:
    """Join ``terminal_city`` as of transaction time, one row per transaction and distinct city."""
    return city_timeline.select("terminal_city").look_up(
        transactions, "trans_date", key="terminal"
    )


def get_successes_with_city(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return the successful transactions whose city is known, with ``terminal_city`` added."""
    successes = transactions.filter(is_success())
    return with_city(
        successes, build_city_timeline(terminals).salted_for(successes, "terminal")
    )


def _get_versions_with_city(terminals: DataFrame) -> Timeline:
    versions_with_city = terminals.filter(is_live()).filter("terminal_city IS NOT NULL")
    return Timeline.of(versions_with_city, TERMINALS.key).select("terminal_city")
