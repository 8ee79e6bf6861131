"""Built-in analytical queries."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.analytics import exposure, links, sketches, turnover
from nightledger.fraud.ownership import OwnershipChain
from nightledger.history.changes import get_change_timestamps
from nightledger.model import CARDS, CLIENTS, TERMINALS
from nightledger.sources.bank_data import BankData
from nightledger.storage.scratch import scratch_warehouse


def account_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily inflow, outflow and running net of each account."""
    data = BankData(spark, data_dir)
    return turnover.compute_account_turnover(data.transactions(), data.history(CARDS))


def city_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, failures and turnover by city, terminal type and day, with subtotals."""
    data = BankData(spark, data_dir)
    return turnover.compute_city_turnover(data.transactions(), data.history(TERMINALS))


def blacklist_lookback_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending per blacklisted passport in the week before its listing and since."""
    data = BankData(spark, data_dir)
    ownership = OwnershipChain.of(*data.owner_histories(), traffic=data.transactions())
    return exposure.compute_blacklist_exposure(
        data.transactions(), ownership, data.blacklist()
    )


def phone_change_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spending in the day after a phone change with the week before it.

    Used as an account takeover signal.
    """
    data = BankData(spark, data_dir)
    changes = get_change_timestamps(data.history(CLIENTS), CLIENTS.key, "phone")
    ownership = OwnershipChain.of(*data.owner_histories(), traffic=data.transactions())
    return exposure.compute_spending_around_changes(
        changes, ownership.owned_successes(data.transactions())
    )


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals used by several cards in the 14 days before their first dispute."""
    return exposure.find_common_purchase_points(
        BankData(spark, data_dir).transactions()
    )


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into rings by shared passports and phones, current or historical."""
    return links.find_client_rings(BankData(spark, data_dir).history(CLIENTS))


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop counts to the nearest blacklisted client via shared passports and phones."""
    data = BankData(spark, data_dir)
    return links.compute_blacklist_distances(data.history(CLIENTS), data.blacklist())


def terminal_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from disputed cards through the card-terminal graph."""
    return links.propagate_risk_scores(BankData(spark, data_dir).transactions())


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active cards per city from stored sketches."""
    data = BankData(spark, data_dir)
    warehouse = scratch_warehouse(spark)
    with warehouse.load() as load:
        daily_sketches = sketches.active_card_sketches(
            data.transactions(), data.history(TERMINALS)
        )
        load.replace(sketches.ACTIVE_CARD_SKETCHES, daily_sketches)
    return sketches.estimate_trailing_active_cards(
        warehouse.read(sketches.ACTIVE_CARD_SKETCHES)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile amounts per day and operation type."""
    return sketches.estimate_amount_quantiles(BankData(spark, data_dir).transactions())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards and terminals that account for at least 0.5% of all transactions."""
    return sketches.find_heavy_hitters(BankData(spark, data_dir).transactions())
