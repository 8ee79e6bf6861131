"""Incremental aggregations of a transaction stream: card sessions and terminal failure spikes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.banking import (
    MONEY_TOTAL_TYPE,
    has_card_and_time,
    is_failure,
    is_success,
    sum_money,
)
from nightledger.functions.clock import day_array, day_of, expand_days, epoch_seconds
from nightledger.operators.ordered import merge_spans
from nightledger.operators.rows import distinct_days
from nightledger.storage.warehouse import Load, Table
from nightledger.streaming.runner import BatchStep
from nightledger.streaming.standing import IncrementalQuery

_FAILURE_COUNTS_SCHEMA = (
    f"attempts bigint, failures bigint, failed_amount {MONEY_TOTAL_TYPE}"
)

CARD_SESSIONS = Table(
    "card_sessions",
    "card_num string, session_start timestamp_ntz, session_end timestamp_ntz, "
    f"attempts bigint, failures bigint, amount {MONEY_TOTAL_TYPE}",
    by_day="session_end",
)
TERMINAL_PANES = Table(
    "terminal_panes",
    f"terminal string, pane timestamp_ntz, {_FAILURE_COUNTS_SCHEMA}",
    by_day="pane",
)
DECLINE_SPIKES = Table(
    "decline_spikes",
    f"terminal string, window_start timestamp_ntz, {_FAILURE_COUNTS_SCHEMA}",
    by_day="window_start",
)


def card_sessions(idle_seconds: int = 1200) -> BatchStep:
    """Build a step that sessionizes card transactions with a maximum gap of ``idle_seconds``.

    The session table is the only state. Each new row starts as its own session and is merged with
    adjacent stored sessions, so a late-arriving row can extend a session or merge two.
    """

    def merge_batch(load: Load, batch: DataFrame) -> None:
        transactions = batch.filter(has_card_and_time())
        batch_days = distinct_days(transactions, "trans_date")
        if not batch_days:
            return
        affected_days = expand_days(batch_days, idle_seconds) | expand_days(
            batch_days, -idle_seconds
        )
        days = load.days(CARD_SESSIONS) & affected_days
        # Sessions are partitioned by end date, so one in a later partition may overlap these days.
        if later_days := {
            day
            for day in load.days(CARD_SESSIONS) - affected_days
            if day > min(affected_days)
        }:
            span = (day_of("session_start"), day_of("session_end"))
            overlaps = F.exists(
                day_array(affected_days), lambda day: day.between(*span)
            )
            long_sessions = load.read(CARD_SESSIONS, later_days).filter(overlaps)
            days |= set(distinct_days(long_sessions, "session_end"))
        sessions = load.read(CARD_SESSIONS, days).unionByName(
            _as_sessions(transactions)
        )
        load.replace(CARD_SESSIONS, _merge_sessions(sessions, idle_seconds), days)

    return merge_batch


def decline_spikes(
    slide_seconds: int = 900, panes_per_window: int = 4, min_failures: int = 3
) -> BatchStep:
    """Build a step that detects failure spikes per terminal over sliding windows.

    A spike has at least ``min_failures`` failures and a failure rate of at least 50%. State holds
    only the totals per terminal and slide interval (a pane). Each window sums its panes.
    """
    slide = f"INTERVAL {slide_seconds} SECONDS"

    def aggregate_panes(batch: DataFrame) -> DataFrame:
        offset_seconds = F.pmod(epoch_seconds("trans_date"), F.lit(slide_seconds))
        pane = F.col("trans_date") - F.expr("INTERVAL 1 SECOND") * offset_seconds
        return (
            batch.filter("terminal IS NOT NULL AND trans_date IS NOT NULL")
            .groupBy("terminal", pane.alias("pane"))
            .agg(
                F.expr("count(*) AS attempts"),
                F.count_if(is_failure()).alias("failures"),
                sum_money(where=is_failure()).alias("failed_amount"),
            )
        )

    def detect_spikes(pane_counts: DataFrame) -> DataFrame:
        return (
            pane_counts.selectExpr(
                "*", f"explode(sequence(0, {panes_per_window - 1})) AS age"
            )
            .groupBy("terminal", F.expr(f"pane - {slide} * age AS window_start"))
            .agg(
                F.expr("sum(attempts) AS attempts"),
                F.expr("sum(failures) AS failures"),
                sum_money("failed_amount").alias("failed_amount"),
            )
            .filter(f"failures >= {min_failures} AND 2 * failures >= attempts")
        )

    window_offset = -slide_seconds * (panes_per_window - 1)
    return IncrementalQuery(
        TERMINAL_PANES,
        DECLINE_SPIKES,
        "terminal",
        window_offset,
        aggregate_panes,
        detect_spikes,
    )


def _as_sessions(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "card_num",
        F.expr("trans_date AS session_start"),
        F.expr("trans_date AS session_end"),
        F.expr("1L AS attempts"),
        is_failure().cast("bigint").alias("failures"),
        F.when(is_success(), F.col("amt")).cast(MONEY_TOTAL_TYPE).alias("amount"),
    )


def _merge_sessions(sessions: DataFrame, idle_seconds: int) -> DataFrame:
    return (
        merge_spans(
            sessions, ["card_num"], "session_start", "session_end", idle_seconds
        )
        .groupBy("card_num", F.expr("chain_start AS session_start"))
        .agg(
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(attempts) AS attempts"),
            F.expr("sum(failures) AS failures"),
            sum_money("amount").alias("amount"),
        )
    )
