"""Predefined fraud queries: individual rules, supporting evidence and case management."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.fraud import casework, evidence, report, rules, tuning, velocity
from nightledger.fraud.ownership import OwnershipChain
from nightledger.history.cities import city_ranges
from nightledger.model import TERMINALS
from nightledger.operators.rows import distinct_days
from nightledger.sources.bank_data import BankData
from nightledger.storage.scratch import materialize

_EVENT_COLUMNS = ("trans_date AS event_dt", "passport", "fio", "phone")


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich successful transactions with their account and owner as of event time."""
    data = BankData(spark, data_dir)
    enriched = _load_ownership(data).owned_successes(data.transactions())
    return enriched.selectExpr(
        "trans_id",
        *_EVENT_COLUMNS,
        "passport_valid_to",
        "acc_valid_to",
        "acc_deleted_flg"
    )


def unenriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions the rules skip because no owner matches, with the reason."""
    data = BankData(spark, data_dir)
    unmatched = _load_ownership(data).unowned_successes(data.transactions())
    return unmatched.select("trans_id", "trans_date", "card_num", "amt", "reason")


def card_ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's validity periods per account version and client version."""
    periods = OwnershipChain.of(*BankData(spark, data_dir).owner_histories()).periods()
    return periods.selectExpr(
        "card_num",
        "account_num",
        "acc_valid_to",
        "acc_deleted_flg",
        "client_id",
        "passport AS passport_num",
        "effective_from AS period_from",
        "CAST(effective_to AS string) AS period_to",
    )


def fraud_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1: find uses of a blacklisted passport (one row per active entry) or an expired one."""
    data = BankData(spark, data_dir)
    blacklist = data.blacklist()
    flags = rules.compute_document_flags(
        data.transactions(), _load_ownership(data).with_listings(blacklist)
    )
    hits = rules.explode_rule_hits(flags.drop(rules.Rule.ACCOUNT.flag), blacklist)
    hits_with_expiry = hits.withColumn("expired", rules.passport_expired())
    return hits_with_expiry.selectExpr(
        "trans_id", *_EVENT_COLUMNS, "entry_dt", "expired"
    )


def fraud_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2: find successful transactions on a deleted or expired account."""
    data = BankData(spark, data_dir)
    return (
        _load_ownership(data)
        .owned_successes(data.transactions())
        .filter(rules.account_hit())
        .withColumn(
            "reason", F.when(rules.account_deleted(), "deleted").otherwise("expired")
        )
        .selectExpr("trans_id", *_EVENT_COLUMNS, "account_num", "reason")
    )


def fraud_multi_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3: find successful transactions on a card used in multiple cities within an hour."""
    data = BankData(spark, data_dir)

    def find_hits() -> DataFrame:
        return rules.find_multi_city_transactions(
            data.transactions(), city_ranges(data.history(TERMINALS))
        )

    return _get_hits_with_owners(data, find_hits).selectExpr(
        "trans_id", "card_num", *_EVENT_COLUMNS
    )


def fraud_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 4: find successes that follow three failures, with amounts decreasing throughout."""
    data = BankData(spark, data_dir)
    find_hits = partial(rules.probing_rows, data.transactions())
    return _get_hits_with_owners(data, find_hits).selectExpr(
        "trans_id", "card_num", "amt", *_EVENT_COLUMNS
    )


def fraud_report_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each nightly run's findings using only the transactions loaded by that day."""
    ledger = BankData(spark, data_dir).ledger()
    return report.findings(
        ledger, distinct_days(ledger.transactions, "load_dt"), as_delivered=True
    )


def findings_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of ten findings per day and rule for manual review."""
    ledger = BankData(spark, data_dir).ledger()
    findings = report.findings(ledger, distinct_days(ledger.transactions, "load_dt"))
    return report.sample_for_review(materialize(findings, "findings"))


def transaction_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four rule flags for every successful transaction with a matching owner."""
    flags = rules.compute_rule_flags(BankData(spark, data_dir).ledger())
    fact_cols = (
        "trans_id",
        "trans_date",
        "card_num",
        "terminal",
        "amt",
        "disputed",
        "client_id",
    )
    return flags.select(*fact_cols, *(rule.flag for rule in rules.Rule))


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-minute and one-hour card velocity features for each transaction."""
    return velocity.with_velocity(BankData(spark, data_dir).transactions()).selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        "attempts AS attempts_20m",
        "failures AS failures_20m",
        "successes AS successes_1h",
        "amount AS amount_1h",
        "terminals AS terminals_1h",
        "idle_seconds",
    )


def city_hop_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each card use, find the card's latest use in another city within the previous hour."""
    data = BankData(spark, data_dir)
    return evidence.find_city_changes(data.transactions(), data.history(TERMINALS))


def recent_attempts_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three attempts that rule 4 evaluates before each success in a burst."""
    return evidence.get_recent_attempts(BankData(spark, data_dir).transactions())


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more card failures, of any duration, and the success ending each."""
    return evidence.find_failure_streaks(BankData(spark, data_dir).transactions())


def rule_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest rules 3 and 4 with shorter and longer lookback windows."""
    data = BankData(spark, data_dir)
    return tuning.backtest_lookbacks(data.transactions(), data.history(TERMINALS))


def rule_dispute_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against later disputes, and its exclusive hits."""
    return tuning.build_dispute_scorecard(transaction_rule_flags(spark, data_dir))


def client_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk clients."""
    return casework.get_riskiest_clients(transaction_rule_flags(spark, data_dir))


def terminal_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terminals with the most flagged transactions in each city."""
    ledger = BankData(spark, data_dir).ledger()
    return casework.get_riskiest_terminals(
        rules.compute_rule_flags(ledger), ledger.terminals
    )


def fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's flagged transactions into cases using a one-day inactivity gap."""
    return casework.sessionize_cases(transaction_rule_flags(spark, data_dir))


def _load_ownership(data: BankData) -> OwnershipChain:
    return OwnershipChain.of(*data.owner_histories(), traffic=data.transactions())


def _get_hits_with_owners(
    data: BankData, find_hits: Callable[[], DataFrame]
) -> DataFrame:
    ownership, hits = run_in_parallel(
        data.spark, [partial(_load_ownership, data), find_hits]
    )
    return ownership.owned_successes(hits)
