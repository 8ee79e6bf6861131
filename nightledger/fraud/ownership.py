"""Point-in-time card ownership lookups: card to account to client, as of event time."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.concurrency import run_in_parallel
from nightledger.fraud.lookback import CARD_TIME_KEY
from nightledger.functions.banking import full_name, is_success
from nightledger.functions.versions import is_live
from nightledger.model import ACCOUNTS, CARDS, CLIENTS
from nightledger.operators.skew import HotKeys, skew_join, window_limit
from nightledger.operators.timeline import Timeline
from nightledger.storage.scratch import materialize

# Flatten the histories only if hot keys add at most this many periods per card version.
_MAX_PERIODS_PER_VERSION = 4


@dataclass(frozen=True)
class OwnershipChain:
    """The join path from a non-deleted card, via any account version, to a non-deleted client.

    Deleted accounts are still joined, because using one is itself a finding. Where versions
    overlap, every complete match is kept.
    """

    cards: Timeline
    accounts: Timeline
    clients: Timeline
    stored_links: tuple[Timeline, ...] = ()

    @classmethod
    def of(
        cls,
        cards: DataFrame,
        accounts: DataFrame,
        clients: DataFrame,
        traffic: DataFrame | None = None,
    ) -> OwnershipChain:
        """Build lookup timelines from the three histories, salting the hot cards in ``traffic``."""
        card_timeline, account_timeline, client_timeline, hot_cards = run_in_parallel(
            cards.sparkSession,
            [
                partial(Timeline.of, cards, CARDS.key, keyless=True),
                partial(Timeline.of, accounts, ACCOUNTS.key),
                partial(Timeline.of, clients, CLIENTS.key),
                partial(busy_cards, traffic),
            ],
        )
        return cls(
            replace(card_timeline, busy=hot_cards),
            account_timeline.select(
                F.expr("valid_to AS acc_valid_to"),
                F.expr("deleted_flg AS acc_deleted_flg"),
                F.expr("client AS client_id"),
            ),
            client_timeline.live().select(
                F.expr("passport_num AS passport"),
                full_name().alias("fio"),
                "phone",
                "passport_valid_to",
            ),
        )

    def with_listings(self, blacklist: DataFrame) -> OwnershipChain:
        """Add ``listed_dt``, the date each client's passport was first blacklisted, or null."""
        first_entries = blacklist.groupBy(F.expr("passport_num AS passport")).agg(
            F.expr("min(entry_dt) AS listed_dt")
        )
        clients = skew_join(self.clients.versions, first_entries, "passport", "left")
        return OwnershipChain(
            self.cards, self.accounts, replace(self.clients, versions=clients)
        )

    def salted(self, hot_cards: HotKeys) -> OwnershipChain:
        """Return a copy that salts lookups for ``hot_cards`` to spread them across tasks."""
        salted_links = tuple(
            replace(link, busy=hot_cards) for link in self.stored_links[:1]
        )
        cards = replace(self.cards, busy=hot_cards)
        return replace(
            self, cards=cards, stored_links=salted_links + self.stored_links[1:]
        )

    def periods(self) -> DataFrame:
        """Return each card's intervals per account and client version, including null card keys."""
        return self.clients.intersect(self.periods_on_accounts())

    def periods_on_accounts(self) -> DataFrame:
        """Return each non-deleted card's intervals per account version."""
        return self.accounts.intersect(self._live_cards().versions)

    def flattens_compactly(self) -> bool:
        """Return False if accounts or clients with many versions and cards fan out too much."""
        if not (self.accounts.hot or self.clients.hot):
            return True
        max_periods = _MAX_PERIODS_PER_VERSION * self.cards.versions.count()
        return (
            self.accounts.hot.pairs_with(self.cards.versions) <= max_periods
            and self.clients.hot.pairs_with(self.periods_on_accounts()) <= max_periods
        )

    def stored(self) -> OwnershipChain:
        """Return a copy with its joins materialized for reuse across batches."""
        return replace(
            self, stored_links=tuple(link.stored() for link in self._links())
        )

    def owned_successes(self, transactions: DataFrame) -> DataFrame:
        """Join successful transactions to their account and owner, one row per complete match."""
        df = transactions.filter(is_success())
        for link in self.stored_links or self._links():
            df = link.look_up(df, "trans_date")
        return df

    def unowned_successes(self, transactions: DataFrame) -> DataFrame:
        """Return successful transactions with no matching owner and the first failed lookup."""
        candidates = transactions.filter(is_success())
        first_link, *remaining_links = self._links()
        if not remaining_links:
            # One anti join removes most rows, so only the rest need a lookup per dimension.
            unmatched = first_link.look_up(candidates, "trans_date", how="left_anti")
            candidates = materialize(unmatched, "unowned")

        lookup_results = candidates.select(*CARD_TIME_KEY).dropna().distinct()
        account_key = F.when(is_live(), F.col(ACCOUNTS.key)).alias(ACCOUNTS.key)
        for link in (
            self.cards.select(account_key, "deleted_flg"),
            self.accounts.select("client_id", "acc_deleted_flg"),
            self.clients.select("fio"),
        ):
            lookup_results = link.look_up(lookup_results, "trans_date", how="left")
        failure_reason = (
            F.when(F.count("deleted_flg") == 0, "unknown_card")
            .when(F.count_if(is_live()) == 0, "deleted_card")
            .when(F.count("acc_deleted_flg") == 0, "no_account")
            .when(F.count("fio") == 0, "no_client")
        )
        reasons = lookup_results.groupBy(*CARD_TIME_KEY).agg(
            failure_reason.alias("reason")
        )
        reason = """CASE WHEN trans_date IS NULL THEN 'no_time'
                         WHEN card_num IS NULL THEN 'unknown_card' ELSE reason END"""
        with_reasons = skew_join(candidates, reasons, CARD_TIME_KEY, "left")
        return with_reasons.withColumn("reason", F.expr(reason)).filter(
            "reason IS NOT NULL"
        )

    def _links(self) -> tuple[Timeline, ...]:
        """Return the timelines to join, in order, to resolve a card's owner.

        The three histories are normally flattened first, so the facts are shuffled once instead of
        three times. If that would cause excessive fan-out, each history is joined separately.
        """
        if self.flattens_compactly():
            return (replace(self.cards, versions=self.periods()),)
        return self._live_cards(), self.accounts, self.clients

    def _live_cards(self) -> Timeline:
        return self.cards.live().select(ACCOUNTS.key)


def busy_cards(traffic: DataFrame | None) -> HotKeys:
    """Detect hot card keys in the given transactions."""
    if traffic is None:
        return HotKeys()
    return HotKeys.find(traffic, [CARDS.key], window_limit(traffic.sparkSession))
