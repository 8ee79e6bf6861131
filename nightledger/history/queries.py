"""Predefined queries over the SCD Type 2 history tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from nightledger.defaults import FILE_WATERMARK
from nightledger.functions.versions import VERSION_COLUMNS
from nightledger.history import states
from nightledger.history.changes import get_attribute_changes
from nightledger.history.cities import build_city_timeline
from nightledger.history.upkeep import find_timeline_violations
from nightledger.model import CLIENTS, DIMENSIONS, TERMINALS, Dimension
from nightledger.operators.scd import attribute_columns
from nightledger.results import run_for_dimensions
from nightledger.sources.bank_data import BankData


def current_card_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current card with its account and owner."""
    return states.get_current_owners(*BankData(spark, data_dir).owner_histories())


def dimensions_as_of(
    spark: SparkSession, data_dir: str, *, at: datetime = datetime(2024, 3, 15, 2, 30)
) -> DataFrame:
    """Return a point-in-time snapshot of accounts, cards, clients and terminals."""
    data = BankData(spark, data_dir)
    snapshot = run_for_dimensions(
        spark, DIMENSIONS, lambda d: states.get_live_versions_as_of(data.history(d), at)
    )
    return snapshot.drop("effective_to", "deleted_flg")


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value for each change to a client attribute or deletion flag."""
    clients = BankData(spark, data_dir).history(CLIENTS)
    tracked_columns = [*attribute_columns(clients.drop(CLIENTS.key)), "deleted_flg"]
    return get_attribute_changes(clients, CLIENTS.key, tracked_columns)


def terminal_city_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous periods each terminal spent in one city."""
    return build_city_timeline(
        BankData(spark, data_dir).history(TERMINALS)
    ).versions.selectExpr(
        "terminal_id",
        "terminal_city",
        "effective_from AS stay_from",
        "CAST(effective_to AS string) AS stay_to",
        "versions",
    )


def daily_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live accounts, cards, clients and terminals at the end of each day with changes."""
    return states.count_live_keys(
        _load_all_versions(spark, data_dir), "dimension", "entity_key"
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys with gaps, overlaps, invalid intervals or not exactly one open version."""
    return find_timeline_violations(
        _load_all_versions(spark, data_dir), ["dimension", "entity_key"]
    )


def expiry_watchlist(
    spark: SparkSession, data_dir: str, *, today: date = FILE_WATERMARK, days: int = 30
) -> DataFrame:
    """Return passports and accounts expiring in the ``days`` after ``today``, with card counts."""
    histories = BankData(spark, data_dir).owner_histories()
    return states.find_expiring_documents(
        *histories, today + timedelta(1), today + timedelta(days)
    )


def _load_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    data = BankData(spark, data_dir)

    def load_intervals(dimension: Dimension) -> DataFrame:
        history = data.history(dimension)
        return history.selectExpr(f"{dimension.key} AS entity_key", *VERSION_COLUMNS)

    return run_for_dimensions(spark, DIMENSIONS, load_intervals)
