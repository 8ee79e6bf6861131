"""Micro-batch tests for streaming jobs, covering late-arriving data and failure recovery."""

from decimal import Decimal

import pytest

from nightledger.fraud.ownership import OwnershipChain
from nightledger.model import TRANSACTIONS
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Warehouse
from nightledger.streaming import activity, alerts, loads, standing
from nightledger.streaming.runner import follow
from tests.support import DAY, at, to_multiset, ledger, payment, stopping_at, table


class StreamHarness:
    """Write batches to a landing folder and restart the streaming job for each one."""

    def __init__(self, spark, base_dir, step, result):
        self.spark = spark
        self.step = step
        self.result = result
        self.landing = str(base_dir / "landing")
        self.location = str(base_dir / "warehouse")

    def deliver(self, *transactions):
        table(self.spark, "card_transactions", transactions).write.mode(
            "append"
        ).parquet(self.landing)
        return self.catch_up()

    def catch_up(self):
        self.warehouse = Warehouse(self.spark, self.location)
        stream = self.spark.readStream.schema(TRANSACTIONS.columns).parquet(
            self.landing
        )
        follow(stream, self.warehouse, "job", self.step).awaitTermination()
        return self.warehouse.read(self.result)


@pytest.fixture
def copied_cards(monkeypatch):
    """Track the cards whose keys or rows an incremental query materializes to scratch storage."""
    cards = set()

    def spy_materialize(df, label):
        materialized_df = materialize(df, label)
        cards.update(row.card_num for row in materialized_df.collect())
        return materialized_df

    monkeypatch.setattr(standing, "materialize", spy_materialize)
    return cards


def test_late_row_triggers_alert_on_next_day(spark, tmp_path):
    step = alerts.multi_city_alerts(ledger(spark, []).terminals)
    harness = StreamHarness(spark, tmp_path, step, alerts.MULTI_CITY_ALERTS)
    other_card_rows = [payment(1, card="c2"), payment(2, card="c2", terminal="B")]
    assert to_multiset(harness.deliver(payment(600), *other_card_rows)) == to_multiset(
        [("c2", at(2), "t2")]
    )
    alerts_df = harness.deliver(payment(-3000, terminal="B"))
    assert to_multiset(alerts_df) == to_multiset(
        [("c2", at(2), "t2"), ("c1", at(600), "t600")]
    )


def test_new_days_are_evaluated_without_materialization(
    either_spark, tmp_path, copied_cards
):
    step = alerts.multi_city_alerts(ledger(either_spark, []).terminals)
    harness = StreamHarness(either_spark, tmp_path, step, alerts.MULTI_CITY_ALERTS)
    unaffected_rows = [
        payment(-3700, card="c2"),
        payment(-3500, card="c2", terminal="B"),
    ]
    harness.deliver(payment(-3600), payment(-5000, card="c3"), *unaffected_rows)
    expected = [("c2", at(-3500), "t-3500"), ("c1", at(0), "t0")]
    second_day = [payment(0, terminal="B"), payment(82_800, card="c4")]
    assert to_multiset(harness.deliver(*second_day)) == to_multiset(expected)
    assert not copied_cards

    late_row = payment(-5001, card="c3", terminal="B")
    third_day = [payment(86_400, card="c4", terminal="B"), payment(90_000, card="c5")]
    expected += [("c3", at(-5000), "t-5000"), ("c4", at(86_400), "t86400")]
    assert to_multiset(harness.deliver(late_row, *third_day)) == to_multiset(expected)
    assert copied_cards == {"c3", "c4"}


def test_multi_city_alerts_handle_nulls_and_duplicates_in_any_batch(spark, tmp_path):
    step = alerts.multi_city_alerts(ledger(spark, []).terminals)
    harness = StreamHarness(spark, tmp_path, step, alerts.MULTI_CITY_ALERTS)
    ignored_rows = [
        payment(None),
        payment(1, card=None),
        payment(2, card=None, terminal="B"),
    ]
    assert harness.deliver(*ignored_rows, payment(3, result=None)).isEmpty()
    null_id_row = (None, *payment(10, terminal="B")[1:])
    assert harness.deliver(
        null_id_row, null_id_row, payment(20, terminal=None)
    ).isEmpty()
    expected = to_multiset([("c1", at(10), None), ("c1", at(20), "t20")])
    assert to_multiset(harness.deliver(payment(-5), *ignored_rows)) == expected
    assert to_multiset(harness.deliver(payment(-5), null_id_row)) == expected


def test_multi_day_lookback_includes_intermediate_days(spark, tmp_path):
    step = alerts.multi_city_alerts(ledger(spark, []).terminals, lookback=3 * 86_400)
    harness = StreamHarness(spark, tmp_path, step, alerts.MULTI_CITY_ALERTS)
    harness.deliver(payment(0), payment(300_000))
    alerts_df = harness.deliver(payment(90_000, terminal="B"))
    assert to_multiset(alerts_df.select("trans_id")) == to_multiset(
        [("t90000",), ("t300000",)]
    )


def test_late_rows_trigger_then_retract_probing_alert(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, alerts.probing_alerts(), alerts.PROBING_ALERTS
    )
    two_failures = [payment(-30, 400, "REJECT"), payment(5, 200, None)]
    assert harness.deliver(*two_failures, payment(9, 100)).isEmpty()
    assert to_multiset(harness.deliver(payment(-20, 300, "REJECT"))) == to_multiset(
        [("c1", at(9), "t9", 100)]
    )
    assert harness.deliver(payment(-40, 50)).isEmpty()


def probing(card, start):
    """Return three declines and a success with decreasing amounts, one per second from ``start``."""
    failures = [
        payment(start + n, 400 - 100 * n, "REJECT", card=card) for n in range(3)
    ]
    return [*failures, payment(start + 3, 100, card=card)]


def test_few_early_rows_do_not_trigger_partial_recompute(
    either_spark, tmp_path, copied_cards
):
    harness = StreamHarness(
        either_spark, tmp_path, alerts.probing_alerts(), alerts.PROBING_ALERTS
    )
    *failures, success = probing("raised", -2)
    assert (
        harness.deliver(
            *probing("kept", 10), *probing("disproved", 10), *failures
        ).count()
        == 2
    )
    other_card_rows = [payment(n, n, card=f"card{n}") for n in range(5000)]
    alerts_df = harness.deliver(
        *other_card_rows, success, payment(9, 50, card="disproved")
    )
    assert to_multiset(alerts_df) == to_multiset(
        [("kept", at(13), "t13", 100), ("raised", at(1), "t1", 100)]
    )
    assert not copied_cards

    assert to_multiset(harness.deliver(payment(9, 50, card="kept"))) == to_multiset(
        [("raised", at(1), "t1", 100)]
    )
    assert copied_cards == {"kept"}


@pytest.mark.parametrize("others", [0, 5000])
def test_probing_alerts_handle_nulls_and_duplicates_in_any_batch(
    spark, tmp_path, others
):
    harness = StreamHarness(
        spark, tmp_path, alerts.probing_alerts(), alerts.PROBING_ALERTS
    )
    ignored_rows = [payment(None), *probing(None, 0)]
    null_id_row = (None, *payment(9)[1:])
    null_fields_row = payment(2, None, None)
    initial_alerts_df = harness.deliver(
        *ignored_rows, payment(1, 400, "REJECT"), null_id_row, *probing("c2", 0)
    )
    assert to_multiset(initial_alerts_df) == to_multiset([("c2", at(3), "t3", 100)])
    other_card_rows = [payment(n, n, card=f"card{n}") for n in range(others)]
    alerts_df = harness.deliver(
        *other_card_rows,
        *ignored_rows,
        null_fields_row,
        null_fields_row,
        null_id_row,
        *probing("c2", 0),
    )
    assert to_multiset(alerts_df) == to_multiset([("c1", at(9), None, 100)])


def test_decline_spike_is_retracted_when_late_successes_lower_decline_rate(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, activity.decline_spikes(), activity.DECLINE_SPIKES
    )
    spikes = harness.deliver(*(payment(second, 10, "REJECT") for second in (0, 1, 899)))
    assert to_multiset(spikes) == to_multiset(
        ("A", at(-900 * n), 3, 3, Decimal(30)) for n in range(4)
    )
    remaining_spikes = harness.deliver(*[payment(-1)] * 4)
    assert to_multiset(remaining_spikes.select("window_start")) == to_multiset(
        [(at(0),)]
    )


def test_late_row_merges_sessions_across_date_partitions(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, activity.card_sessions(), activity.CARD_SESSIONS
    )
    long_session_rows = [payment(second, 1) for second in range(2400, 400_000, 1200)]
    assert (
        harness.deliver(payment(0, 1), payment(-1201, 1), *long_session_rows).count()
        == 3
    )
    sessions = harness.deliver(payment(1200, 1, "REJECT")).drop("card_num")
    merged_session = (
        at(0),
        long_session_rows[-1][1],
        len(long_session_rows) + 2,
        1,
        len(long_session_rows) + 1,
    )
    assert to_multiset(sessions) == to_multiset(
        [(at(-1201), at(-1201), 1, 0, 1), merged_session]
    )


def test_batch_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, activity.card_sessions(), activity.CARD_SESSIONS
    )
    files_before = harness.deliver(payment(0)).inputFiles()
    harness.deliver(payment(-900_000), payment(900_000))
    assert (
        harness.warehouse.read(activity.CARD_SESSIONS, [DAY]).inputFiles()
        == files_before
    )


def test_repeated_alert_appends_do_not_rewrite_earlier_partition(spark, warehouse):
    tables = ledger(spark, [], blacklist=[("P1", DAY)])
    ownership = OwnershipChain.of(tables.cards, tables.accounts, tables.clients)
    step = alerts.document_alerts(ownership, tables.blacklist)
    alerts_table = alerts.DOCUMENT_ALERTS
    with warehouse.load() as load:
        step(load, table(spark, "card_transactions", [payment(0), payment(86_400)]))
        files_before = load.read(alerts_table, [DAY]).inputFiles()
        next_day_df = load.read(alerts_table, [at(86_400).date()])
        for _ in range(40):
            load.append(alerts_table, next_day_df)
    assert warehouse.read(alerts_table, [DAY]).inputFiles() == files_before
    assert warehouse.read(alerts_table).count() == 42


def test_deduplicates_rows_including_null_timestamps(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, loads.keep_first_copies, loads.DEDUPLICATED_TRANSACTIONS
    )
    assert harness.deliver(payment(0), payment(0), payment(None, None)).count() == 2
    assert harness.deliver(payment(0), payment(0, 7), payment(None, None)).count() == 3


def test_stream_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    stream = spark.readStream.schema(TRANSACTIONS.columns).parquet(str(landing))
    query = follow(
        stream, warehouse, "job", loads.keep_first_copies, interval="100 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            batch_df = table(
                spark, "card_transactions", map(payment, range(expected_count))
            )
            batch_df.coalesce(1).write.mode("append").parquet(str(landing))
            for _ in range(600):
                if (
                    warehouse.read(loads.DEDUPLICATED_TRANSACTIONS).count()
                    == expected_count
                ):
                    break
                query.awaitTermination(0.1)
            assert (
                warehouse.read(loads.DEDUPLICATED_TRANSACTIONS).count()
                == expected_count
            )
        assert query.isActive
    finally:
        query.stop()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_batch_is_applied_exactly_once(spark, tmp_path, after_publishing):
    harness = StreamHarness(
        spark, tmp_path, activity.card_sessions(), activity.CARD_SESSIONS
    )
    harness.deliver(payment(0))
    with stopping_at(0, after_publishing=after_publishing):
        harness.deliver(payment(10), payment(20))
    assert [row.attempts for row in harness.catch_up().collect()] == [3]
