"""Micro-batch steps for the four fraud rules. They reuse the batch rules unchanged."""

from pyspark.sql import DataFrame

from nightledger.fraud import rules
from nightledger.fraud.lookback import CARD_TIME_KEY
from nightledger.fraud.ownership import OwnershipChain, busy_cards
from nightledger.functions.banking import ATTEMPT_ORDER, has_card_and_time, is_success
from nightledger.history.cities import city_ranges
from nightledger.storage.warehouse import Load, Table
from nightledger.streaming.runner import BatchStep
from nightledger.streaming.standing import IncrementalQuery

_ALERT_SCHEMA = "card_num string, trans_date timestamp_ntz, trans_id string"

DOCUMENT_ALERTS = Table(
    "document_alerts",
    "trans_id string, event_dt timestamp_ntz, client_id string, passport string, "
    "event_type smallint",
    by_day="event_dt",
)
CARD_SIGHTINGS = Table(
    "card_sightings",
    f"{_ALERT_SCHEMA}, terminal string, oper_result string",
    by_day="trans_date",
)
MULTI_CITY_ALERTS = Table("multi_city_alerts", _ALERT_SCHEMA, by_day="trans_date")
CARD_ATTEMPTS = Table(
    "card_attempts",
    f"{_ALERT_SCHEMA}, amt decimal(18,2), oper_result string",
    by_day="trans_date",
)
PROBING_ALERTS = Table(
    "probing_alerts", f"{_ALERT_SCHEMA}, amt decimal(18,2)", by_day="trans_date"
)


def document_alerts(ownership: OwnershipChain, blacklist: DataFrame) -> BatchStep:
    """Build the step for rules 1 and 2. They need no other transactions, so it is append-only."""
    owners = ownership.with_listings(blacklist).stored()

    def append_alerts(load: Load, batch: DataFrame) -> None:
        flags = rules.compute_document_flags(batch, owners.salted(busy_cards(batch)))
        hits = rules.explode_rule_hits(flags, blacklist)
        columns = (
            "trans_id",
            "trans_date AS event_dt",
            "client_id",
            "passport",
            "event_type",
        )
        load.append(DOCUMENT_ALERTS, hits.selectExpr(*columns))

    return append_alerts


def multi_city_alerts(
    terminals: DataFrame, lookback: int = rules.MULTI_CITY_SECONDS
) -> BatchStep:
    """Build the rule 3 step, without owner data. Late rows can flag already processed rows."""
    cities = city_ranges(terminals).stored()

    def select_successes(batch: DataFrame) -> DataFrame:
        successes = batch.filter(is_success() & has_card_and_time())
        return successes.select(*CARD_TIME_KEY, "trans_id", "terminal", "oper_result")

    def compute_alerts(transactions: DataFrame) -> DataFrame:
        hits = rules.find_multi_city_transactions(transactions, cities, lookback)
        return hits.drop("terminal", "oper_result").distinct()

    return IncrementalQuery(
        CARD_SIGHTINGS,
        MULTI_CITY_ALERTS,
        "card_num",
        lookback,
        select_successes,
        compute_alerts,
    )


def probing_alerts(lookback: int = rules.PROBING_SECONDS) -> BatchStep:
    """Build the rule 4 step, without owner data. Late rows can raise or retract alerts."""

    def select_attempts(batch: DataFrame) -> DataFrame:
        return batch.filter(has_card_and_time()).select("card_num", *ATTEMPT_ORDER)

    def compute_alerts(attempts: DataFrame) -> DataFrame:
        return rules.probing_rows(attempts, lookback).drop("oper_result").distinct()

    return IncrementalQuery(
        CARD_ATTEMPTS,
        PROBING_ALERTS,
        "card_num",
        lookback,
        select_attempts,
        compute_alerts,
    )
