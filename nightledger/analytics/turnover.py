"""Turnover and transaction volume by account and by location."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.analytics.wide import terminal_states
from nightledger.functions.banking import (
    MONEY_TOTAL_TYPE,
    is_failure,
    is_success,
    sum_money,
)
from nightledger.functions.clock import day_of
from nightledger.functions.versions import is_live
from nightledger.model import CARDS
from nightledger.operators.rows import union_all
from nightledger.operators.skew import (
    HotKeys,
    repartition_by_keys,
    task_count,
    window_limit,
)
from nightledger.operators.timeline import Timeline

# Operation types that credit an account. All others are debits.
INFLOW_TYPES = ("CASHIN", "REFUND")

# Detail level n groups by the first n of these columns.
_ROLLUP_COLUMNS = ("terminal_city", "terminal_type", "trans_dt")
_NEW_CARD_COLUMNS = tuple(
    f"new_cards_{level}" for level in range(len(_ROLLUP_COLUMNS) + 1)
)


def compute_account_turnover(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute the daily inflow, outflow and running net of each account.

    Each transaction is attributed to its card's account as of the transaction time.
    """
    assigned_cards = cards.filter(is_live()).filter("account_num IS NOT NULL")
    card_accounts = Timeline.of(assigned_cards, CARDS.key).select("account_num").stays()
    is_inflow = F.coalesce(F.col("oper_type").isin(*INFLOW_TYPES), F.lit(False))
    daily_totals = (
        card_accounts.salted_for(transactions)
        .look_up(transactions.filter(is_success()), "trans_date")
        .groupBy("account_num", day_of("trans_date").alias("trans_dt"))
        .agg(
            F.expr("count(*) AS transactions"),
            sum_money(where=is_inflow).alias("inflow"),
            sum_money(where=~is_inflow).alias("outflow"),
        )
    )
    running_window = Window.partitionBy("account_num").orderBy("trans_dt")
    running_net = F.sum(F.expr("inflow - outflow")).over(running_window)
    return daily_totals.withColumn("running_net", running_net.cast(MONEY_TOTAL_TYPE))


def compute_city_turnover(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Roll up totals by city, terminal type and day; ``detail_level`` 0 is the grand total.

    The facts, including distinct card counts, are pre-aggregated at the finest grain before the
    rollup expands each row into its four levels.
    """
    spark = transactions.sparkSession
    hot_cards, hot_terminals = HotKeys.find_each(
        transactions, [["card_num"], ["terminal"]], window_limit(spark)
    )
    states = replace(terminal_states(terminals), busy=hot_terminals)
    enriched = states.look_up(transactions, "trans_date", "terminal", how="left")
    totals = _aggregate_finest_grain(
        enriched.withColumn("trans_dt", day_of("trans_date")), hot_cards
    )
    # A rollup of empty input has no grand total, so add a zero row and keep it only at that level.
    zero_row = spark.sql("SELECT 0L AS transactions, 0L AS failures")
    return (
        union_all([totals, zero_row])
        .rollup(*_ROLLUP_COLUMNS)
        .agg(
            F.expr(
                f"CAST({len(_ROLLUP_COLUMNS)} - bit_count(grouping_id()) AS int) AS detail_level"
            ),
            F.expr("sum(transactions) AS transactions"),
            F.expr("sum(failures) AS failures"),
            F.array(*(F.sum(name) for name in _NEW_CARD_COLUMNS)).alias("new_cards"),
            F.expr("count(DISTINCT busy_card) AS busy_cards"),
            sum_money("turnover").alias("turnover"),
        )
        .withColumn(
            "cards", F.expr("coalesce(new_cards[detail_level], 0) + busy_cards")
        )
        .select(
            "detail_level",
            *_ROLLUP_COLUMNS,
            "transactions",
            "failures",
            "cards",
            "turnover",
        )
        .filter("transactions > 0 OR detail_level = 0")
    )


def _aggregate_finest_grain(transactions: DataFrame, hot_cards: HotKeys) -> DataFrame:
    """Aggregate by all rollup columns and ``busy_card``, which is null except for hot cards.

    Each non-hot card's rows are sorted by the rollup columns. At each level, only its first row in
    a group counts as new, so the new-card counts sum to exact distinct counts. Rows with a hot or
    null card are instead salted across all tasks and never count as new.
    """
    salt = "IF(_hot IS NULL AND card_num IS NOT NULL, NULL, hash(trans_date, amt, terminal))"
    salted = hot_cards.mark(transactions, ["card_num"]).select(
        *_ROLLUP_COLUMNS,
        "card_num",
        F.expr(salt).alias("salt"),
        is_failure().alias("failed"),
        "amt",
    )
    card_window = Window.partitionBy("card_num", "salt").orderBy(*_ROLLUP_COLUMNS)
    first_new_level = F.when(F.isnull("previous"), 0)
    for level, name in enumerate(_ROLLUP_COLUMNS, start=1):
        first_new_level = first_new_level.when(
            F.expr(f"previous.{name} IS DISTINCT FROM {name}"), level
        )
    num_partitions = task_count(transactions.sparkSession, hot_cards.total_rows)
    return (
        repartition_by_keys(salted, ["card_num", "salt"], num_partitions)
        .withColumn("previous", F.lag(F.struct(*_ROLLUP_COLUMNS)).over(card_window))
        .withColumn("new_from", F.when(F.isnull("salt"), first_new_level))
        .groupBy(*_ROLLUP_COLUMNS, F.expr("nvl2(salt, card_num, NULL) AS busy_card"))
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("count_if(failed) AS failures"),
            sum_money(where=~F.col("failed")).alias("turnover"),
            *(
                F.expr(f"count_if(new_from <= {n}) AS {name}")
                for n, name in enumerate(_NEW_CARD_COLUMNS)
            ),
        )
    )
