"""Current-state and point-in-time queries over SCD Type 2 history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.clock import day_of, timestamp_literal
from nightledger.functions.versions import DELETED, is_current, is_live
from nightledger.operators.ordered import earlier_rows
from nightledger.operators.rows import union_all
from nightledger.operators.skew import skew_join


def get_live_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the live versions that were valid at ``as_of``."""
    is_effective = timestamp_literal(as_of).between(
        F.col("effective_from"), F.col("effective_to")
    )
    return history.filter(is_live() & is_effective)


def get_current_rows(history: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select distinct non-null keys and ``columns`` (SQL expressions) from the current versions."""
    current = history.filter(is_current()).filter(f"{key} IS NOT NULL")
    return current.selectExpr(key, *columns).distinct()


def get_current_owners(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Left join every current card to its current account and client."""
    current_cards = get_current_rows(cards, "card_num", "account_num")
    current_accounts = get_current_rows(accounts, "account_num", "valid_to", "client")
    current_clients = get_current_rows(clients, "client_id", "passport_num", "phone")
    account_owners = (
        skew_join(
            current_accounts, current_clients, F.expr("client = client_id"), "left"
        )
        .selectExpr(
            "account_num", "true AS has_account", "valid_to", *current_clients.columns
        )
        .distinct()
    )
    card_owners = skew_join(current_cards, account_owners, "account_num", "left")
    return card_owners.fillna({"has_account": False}).select(
        "card_num", *account_owners.columns
    )


def find_expiring_documents(
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Find current passports and accounts expiring from ``start_date`` to ``end_date`` inclusive.

    ``cards`` counts the current cards whose transactions would be flagged after the expiry.
    """
    in_period = f"expires BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    current_cards = get_current_rows(cards, "card_num", "account_num")
    current_accounts = get_current_rows(
        accounts, "account_num", "client AS client_id", "valid_to AS expires"
    )
    expiring_accounts = current_accounts.filter(in_period)
    expiring_passports = get_current_rows(
        clients, "client_id", "passport_num AS document", "passport_valid_to AS expires"
    ).filter(in_period)

    def with_card_count(
        documents: DataFrame, linked_cards: DataFrame, join_key: str
    ) -> DataFrame:
        counts = linked_cards.groupBy(join_key).agg(
            F.expr("count(DISTINCT card_num) AS cards")
        )
        return skew_join(documents, counts, join_key, "left")

    client_ids = expiring_passports.select("client_id").distinct()
    client_accounts = skew_join(
        current_accounts.drop("expires").distinct(),
        client_ids,
        "client_id",
        "left_semi",
    )
    client_cards = skew_join(current_cards, client_accounts, "account_num")
    by_passport = with_card_count(expiring_passports, client_cards, "client_id")
    by_account = with_card_count(expiring_accounts, current_cards, "account_num")
    expiring_documents = [
        by_passport.selectExpr("*", "'passport' AS kind"),
        by_account.selectExpr("*", "'account' AS kind", "account_num AS document"),
    ]
    return union_all(expiring_documents).selectExpr(
        "kind", "client_id", "document", "expires", "coalesce(cards, 0) AS cards"
    )


def count_live_keys(histories: DataFrame, group_key: str, key: str) -> DataFrame:
    """Count new versions, deletions and end-of-day live keys per group and version start date.

    Each key contributes +1 when it becomes live and -1 when it stops; a running sum of these
    deltas gives the live count. Both windows have at most one row per day in each partition.
    """
    non_null_versions = histories.dropna(subset=[key, "effective_from"])
    versions = non_null_versions.withColumn("change_dt", day_of("effective_from"))
    preceding_window = earlier_rows(
        Window.partitionBy(group_key, key).orderBy("change_dt")
    )
    deltas = (
        versions.filter(is_live())
        .groupBy(group_key, key, "change_dt")
        .agg(F.expr("CAST(max(effective_to) + INTERVAL 1 SECOND AS date) AS gone_dt"))
        .withColumn(
            "counted_from",
            F.greatest("change_dt", F.max("gone_dt").over(preceding_window)),
        )
        .filter("counted_from < gone_dt")
        .selectExpr(
            group_key, "stack(2, counted_from, 1, gone_dt, -1) AS (change_dt, step)"
        )
    )
    return (
        union_all([versions.select(group_key, "change_dt", "deleted_flg"), deltas])
        .groupBy(group_key, "change_dt")
        .agg(
            F.count_if(is_live()).alias("versions_started"),
            F.expr(f"count_if(deleted_flg = '{DELETED}') AS deletions"),
            F.expr("count_if(step IS NULL) AS starts"),
            F.expr("coalesce(sum(step), 0) AS step"),
        )
        .withColumn(
            "live_keys",
            F.sum("step").over(Window.partitionBy(group_key).orderBy("change_dt")),
        )
        .filter("starts > 0")
        .drop("starts", "step")
    )
