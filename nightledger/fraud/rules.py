"""The four fraud rules, evaluated on successful transactions that have an owner.

1. The owner's passport is blacklisted or has expired.
2. The account is deleted or has expired.
3. The card was used in multiple cities within an hour.
4. The transaction follows three failures within twenty minutes, and all four amounts decrease.
"""

from dataclasses import dataclass, replace
from enum import IntEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.fraud.lookback import Traffic, with_patterns
from nightledger.fraud.ownership import OwnershipChain
from nightledger.fraud.patterns import AmountProbingPattern, MultiCityPattern
from nightledger.functions.banking import expired_by, is_success
from nightledger.functions.versions import DELETED
from nightledger.history.cities import city_ranges
from nightledger.model import Ledger
from nightledger.operators.skew import skew_join
from nightledger.operators.timeline import Timeline

MULTI_CITY_SECONDS = 3600
PROBING_SECONDS = 1200


class Rule(IntEnum):
    """Fraud rule identifier. The value is reported as ``event_type``."""

    PASSPORT = 1
    ACCOUNT = 2
    MULTI_CITY = 3
    PROBING = 4

    @property
    def label(self) -> str:
        """The rule's name as it appears in results."""
        return self.name.lower()

    @property
    def flag(self) -> str:
        """The name of the rule's boolean flag column."""
        return f"{self.label}_hit"


@dataclass(frozen=True)
class Lookbacks:
    """Lookback windows, in seconds, for the two behavioural rules."""

    multi_city: int = MULTI_CITY_SECONDS
    probing: int = PROBING_SECONDS

    @property
    def longest(self) -> int:
        """The longest lookback, which bounds how long a transaction can affect later flags."""
        return max(self.multi_city, self.probing)


DEFAULT_LOOKBACKS = Lookbacks()


def passport_expired() -> Column:
    """Return whether the owner's passport had expired at transaction time."""
    return expired_by("passport_valid_to", "trans_date")


def passport_hit() -> Column:
    """Evaluate rule 1. A blacklist entry applies from the start of its day and never expires."""
    return passport_expired() | F.expr(
        "coalesce(listed_dt <= CAST(trans_date AS date), false)"
    )


def account_deleted() -> Column:
    """Return whether the account had been deleted at transaction time."""
    return F.expr(f"acc_deleted_flg <=> '{DELETED}'")


def account_hit() -> Column:
    """Evaluate rule 2: the account is deleted or has expired."""
    return account_deleted() | expired_by("acc_valid_to", "trans_date")


def multi_city_hit(lookback_seconds: int | str = MULTI_CITY_SECONDS) -> Column:
    """Evaluate rule 3 for a lookback given as a number or a column name."""
    return F.expr(f"coalesce(city_span <= {lookback_seconds}, false)")


def probing_hit(lookback_seconds: int | str = PROBING_SECONDS) -> Column:
    """Evaluate rule 4 for a lookback given as a number or a column name."""
    in_window = f"probe.span <= {lookback_seconds} AND coalesce(probe.spoiler_span > {lookback_seconds}, true)"
    return F.expr(f"coalesce(amt < probe.least_amt AND {in_window}, false)")


def is_flagged() -> Column:
    """Return whether any rule flagged the transaction."""
    return F.expr(" OR ".join(rule.flag for rule in Rule))


def find_multi_city_transactions(
    transactions: DataFrame, city_timeline: Timeline, lookback: int = MULTI_CITY_SECONDS
) -> DataFrame:
    """Return the transactions that match rule 3, with or without an owner."""
    hot_keys = Traffic.of(transactions, lookback)
    pattern = MultiCityPattern(
        replace(city_timeline, busy=hot_keys.terminals), lookback
    )
    features = with_patterns(transactions, [pattern], busy_days=hot_keys.card_days)
    return features.filter(is_success() & multi_city_hit(lookback)).select(
        *transactions.columns
    )


def probing_rows(transactions: DataFrame, lookback: int = PROBING_SECONDS) -> DataFrame:
    """Return the transactions that match rule 4, with or without an owner."""
    features = with_patterns(transactions, [AmountProbingPattern(lookback)])
    return features.filter(is_success() & probing_hit(lookback)).select(
        *transactions.columns
    )


def compute_behaviour_flags(
    transactions: DataFrame,
    terminals: DataFrame,
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
) -> DataFrame:
    """Return rule 3 and 4 features and flags for successes that have a card and a timestamp."""
    return _compute_behaviour_flags_and_hot_keys(
        transactions, terminals, lookbacks, visible=None
    )[0]


def compute_document_flags(
    transactions: DataFrame, ownership: OwnershipChain
) -> DataFrame:
    """Return successful transactions that have an owner, with flags for rules 1 and 2.

    ``ownership`` must include blacklist dates. See ``OwnershipChain.with_listings``.
    """
    return ownership.owned_successes(transactions).withColumns(
        {Rule.PASSPORT.flag: passport_hit(), Rule.ACCOUNT.flag: account_hit()}
    )


def compute_rule_flags(
    ledger: Ledger,
    lookbacks: Lookbacks = DEFAULT_LOOKBACKS,
    visible: Column | None = None,
) -> DataFrame:
    """Return successful transactions joined to their owners, with all four non-null rule flags.

    ``visible`` determines whether a transaction is included for the day ``view_dt``, either for
    evaluation or as lookback context. Rows without an owner still provide lookback context.
    """
    owner_histories = (ledger.cards, ledger.accounts, ledger.clients)
    behaviour_args = (ledger.transactions, ledger.terminals, lookbacks, visible)
    ownership, (behaviour_flags, hot_keys) = run_in_parallel(
        ledger.transactions.sparkSession,
        [
            partial(OwnershipChain.of, *owner_histories),
            partial(_compute_behaviour_flags_and_hot_keys, *behaviour_args),
        ],
    )
    return compute_document_flags(
        behaviour_flags,
        ownership.with_listings(ledger.blacklist).salted(hot_keys.cards),
    )


def explode_rule_hits(flags: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Explode ``flags`` into one row per triggered rule, identified by ``event_type``.

    A passport hit appears once for each blacklist entry in effect, with its date in ``entry_dt``.
    """
    rule_exprs = (
        f"IF({r.flag}, {r.value}S, NULL)" for r in Rule if r.flag in flags.columns
    )
    hits = flags.withColumn(
        "event_type", F.expr(f"explode(array({', '.join(rule_exprs)}))")
    )
    join_condition = F.expr(
        f"""passport = passport_num AND event_type = {Rule.PASSPORT.value}
            AND entry_dt <= CAST(trans_date AS date)"""
    )
    entry_counts = blacklist.groupBy("passport_num", "entry_dt").agg(
        F.expr("int(count(*)) AS copies")
    )
    joined = skew_join(
        hits.filter("event_type IS NOT NULL"), entry_counts, join_condition, "left"
    )
    return joined.withColumn(
        "entry_dt", F.expr("explode(array_repeat(entry_dt, nvl(copies, 1)))")
    )


def _compute_behaviour_flags_and_hot_keys(
    transactions: DataFrame,
    terminals: DataFrame,
    lookbacks: Lookbacks,
    visible: Column | None,
) -> tuple[DataFrame, Traffic]:
    find_hot_keys = partial(Traffic.of, transactions, lookbacks.longest, visible)
    hot_keys, city_timeline = run_in_parallel(
        terminals.sparkSession, [find_hot_keys, partial(city_ranges, terminals)]
    )
    city_timeline = replace(city_timeline, busy=hot_keys.terminals)
    # Probing needs the finer sort order, so it runs first and the city scan reuses its sort.
    patterns = [
        AmountProbingPattern(lookbacks.probing),
        MultiCityPattern(city_timeline, lookbacks.multi_city),
    ]
    features = with_patterns(transactions, patterns, visible, hot_keys.card_days)
    flag_columns = {
        Rule.MULTI_CITY.flag: multi_city_hit(lookbacks.multi_city),
        Rule.PROBING.flag: probing_hit(lookbacks.probing),
    }
    return features.filter(is_success()).withColumns(flag_columns), hot_keys
