"""Query boundary tests using small synthetic datasets and hand-computed expected results."""

from datetime import timedelta

import pytest

from nightledger.catalog import discover_queries
from nightledger.functions.versions import OPEN_END
from tests.messy_bank import write_tables
from tests.support import (
    ALWAYS_VALID,
    DAY,
    LONG_AGO,
    at,
    to_multiset,
    client,
    drop_files,
    payment,
)

NEXT_DAY = DAY + timedelta(1)
SECONDS_PER_WEEK = 7 * 86_400


@pytest.fixture
def answer(spark, tmp_path):
    """Return a query runner seeded with one card, account and client, and terminals in 3 cities."""

    def run_query(name, payments=(), **tables):
        default_tables = {
            "card_transactions": payments,
            "card_hist": [("c1", "a1", *ALWAYS_VALID)],
            "account_hist": [("a1", None, "p1", *ALWAYS_VALID)],
            "client_hist": [(*client(), *ALWAYS_VALID)],
            "terminal_hist": [
                (city, "POS", city.lower(), "", *ALWAYS_VALID) for city in "ABC"
            ],
        }
        return discover_queries()[name](
            spark, write_tables(tmp_path, default_tables | tables)
        )

    return run_query


def assert_result(df, columns, expected):
    assert df.columns == columns.split()
    assert to_multiset(df) == to_multiset(expected)


def test_velocity_window_bounds_are_inclusive(answer):
    payments = [payment(-3601, 1, terminal="C"), payment(-3600, 2, terminal="B")]
    payments += [
        payment(-1201, 9, "REJECT"),
        payment(-1200, 9, None),
        payment(-7, None),
    ]
    payments += [
        payment(0, 4, trans_id="own"),
        payment(0, 8, terminal=None),
        payment(None),
    ]
    assert_result(
        answer("card_velocity_features", payments).filter(
            "trans_id IN ('own', 't-3601')"
        ),
        "trans_id card_num trans_date attempts_20m failures_20m successes_1h amount_1h "
        "terminals_1h idle_seconds",
        [
            ("own", "c1", at(0), 2, 1, 4, 14, 2, 7),
            ("t-3601", "c1", at(-3601), 0, 0, 1, 1, 1, None),
        ],
    )


def test_city_hop_looks_back_one_hour_and_breaks_ties_by_min_city(answer):
    visits = [(0, "C"), (0, "B"), (3600, "A"), (7201, "B")]
    assert_result(
        answer(
            "city_hop_evidence",
            [payment(offset, terminal=city) for offset, city in visits],
        ),
        "card_num trans_date city previous_date previous_city gap_seconds",
        [
            ("c1", at(0), "c", at(0), "b", 0),
            ("c1", at(0), "b", at(0), "c", 0),
            ("c1", at(3600), "a", at(0), "b", 3600),
        ],
    )


def test_recent_attempts_look_back_twenty_minutes_and_break_ties_by_id(answer):
    failures = [(-1201, 90, "w"), (-1200, 80, "x"), (-5, 60, "z"), (-5, None, "y")]
    payments = [
        payment(offset, amt, "REJECT", trans_id=txn_id)
        for offset, amt, txn_id in failures
    ]
    assert_result(
        answer("recent_attempts_evidence", [*payments, payment(0), payment(0)]),
        "card_num trans_date recency attempts attempt_id attempt_date attempt_amt attempt_result "
        "prev_amt",
        [
            ("c1", at(0), 1, 3, "z", at(-5), 60, "REJECT", 61),
            ("c1", at(0), 2, 3, "y", at(-5), None, "REJECT", 80),
            ("c1", at(0), 3, 3, "x", at(-1200), 80, "REJECT", 81),
        ],
    )


def test_longer_lookback_adds_city_hop_hit_and_drops_decreasing_amount_hit(answer):
    failures = [
        payment(s, amt, "REJECT")
        for s, amt in [(-1201, 1), (-600, 9), (-2, 8), (-1, 7)]
    ]
    hits = {(3, 3600), (3, 7200), (4, 600), (4, 1200)}
    misses = {(3, 900), (3, 1800), (4, 300), (4, 2400)}
    assert_result(
        answer(
            "rule_window_backtest",
            [payment(-1801, terminal="B"), *failures, payment(0, 6)],
        ),
        "event_type window_seconds hits cards disputed_hits",
        [
            (*setting, int(setting in hits), int(setting in hits), 0)
            for setting in hits | misses
        ],
    )


def test_fraud_case_closes_when_gap_exceeds_one_day(answer):
    payments = [payment(0, 1), payment(86_400, None), payment(172_801, 5)]
    expired_accounts = [("a1", DAY - timedelta(1), "p1", *ALWAYS_VALID)]
    assert_result(
        answer("fraud_cases", payments, account_hist=expired_accounts),
        "client_id opened closed flagged_rows cards amount rules",
        [
            ("p1", at(0), at(86_400), 2, 1, 1, "2"),
            ("p1", at(172_801), at(172_801), 1, 1, 5, "2"),
        ],
    )


def test_spending_covers_day_after_and_week_before_phone_change(answer):
    clients = [
        (*client(), LONG_AGO, at(-1), "N"),
        (*client(phone=None), at(0), OPEN_END, "N"),
    ]
    offsets = [-SECONDS_PER_WEEK - 1, -SECONDS_PER_WEEK, -1, 0, 86_399, 86_400]
    payments = [payment(offset, 2**n) for n, offset in enumerate(offsets)]
    assert_result(
        answer("phone_change_spending", payments, client_hist=clients),
        "client_id changed_at after_rows after_amount before_rows before_amount",
        [("p1", at(0), 2, 8 + 16, 2, 2 + 4)],
    )


def test_exposure_starts_seven_calendar_days_before_first_blacklisting(answer):
    payments = [
        payment(offset, 2**n)
        for n, offset in enumerate([-SECONDS_PER_WEEK - 1, -SECONDS_PER_WEEK, -1, 0])
    ]
    blacklist_rows = [(DAY, at(0), "P1"), (NEXT_DAY, at(86_400), "P1")]
    blacklist_rows += [(DAY - timedelta(1), at(-5), "P1")]
    assert_result(
        answer("blacklist_lookback_exposure", payments, blacklist_drops=blacklist_rows),
        "passport_num listed_dt before_rows before_amount since_rows since_amount",
        [("P1", DAY, 2, 2 + 4, 1, 8)],
    )


def test_turnover_uses_point_in_time_account_for_reassigned_card(answer):
    cards = [("c1", "a1", LONG_AGO, at(86_400), "N")] * 2 + [
        ("c1", "a2", at(86_401), *ALWAYS_VALID[1:])
    ]
    refund = (*payment(86_400, 30)[:3], "REFUND", *payment(86_400, 30)[4:])
    payments = [payment(0, 100), payment(86_399, None), refund, payment(86_401, 7)]
    assert_result(
        answer(
            "account_daily_turnover", [*payments, payment(1, 5, None)], card_hist=cards
        ),
        "account_num trans_dt transactions inflow outflow running_net",
        [
            ("a1", DAY, 2, 0, 100, -100),
            ("a1", NEXT_DAY, 1, 30, 0, -70),
            ("a2", NEXT_DAY, 1, 0, 7, -7),
        ],
    )


def test_purchase_point_counts_visits_up_to_two_weeks_before_dispute(answer):
    visits = {
        "a": -2 * SECONDS_PER_WEEK - 1,
        "b": -2 * SECONDS_PER_WEEK,
        "c": -9,
        "d": -1,
        "e": 0,
    }
    payments = [payment(offset, card=card) for card, offset in visits.items()]
    payments += [(*payment(0, terminal="B", card=card)[:-1], True) for card in visits]
    assert_result(
        answer("common_purchase_points", payments),
        "terminal cards victim_cards victim_share",
        [("A", 5, 3, 0.6)],
    )


def test_decline_streaks_require_three_failures_and_may_remain_open(answer):
    results = [
        "REJECT",
        "REJECT",
        "SUCCESS",
        None,
        "success",
        "REJECT",
        "SUCCESS",
        *[None] * 3,
    ]
    assert_result(
        answer(
            "decline_streaks",
            [payment(n, n, result) for n, result in enumerate(results)],
        ),
        "card_num streak_no started ended failures max_amt success_date success_amt",
        [
            ("c1", 1, at(3), at(5), 3, 5, at(6), 6),
            ("c1", 2, at(7), at(9), 3, 9, None, None),
        ],
    )


def test_arrivals_are_early_on_time_or_late_by_calendar_day(answer):
    late_date = DAY + timedelta(3)
    payments = [payment(86_399), payment(86_400, loaded=DAY), payment(None)]
    payments += [
        payment(0, 5, loaded=late_date),
        payment(0, 6, "REJECT", loaded=late_date),
    ]
    assert_result(
        answer("late_arrival_profile", payments),
        "trans_dt early_rows on_time_rows late_rows max_lag_days late_success_amount has_report",
        [(DAY, 0, 1, 2, 3, 5, True), (NEXT_DAY, 1, 0, 0, -1, 0, False)],
    )


def test_duplicate_ids_distinguish_exact_duplicates_from_conflicts(answer):
    payments = [
        payment(0),
        payment(0, loaded=NEXT_DAY),
        payment(1),
        payment(1, None),
        payment(2),
    ]
    assert_result(
        answer("duplicate_transaction_ids", payments),
        "trans_id row_count variants first_load_dt last_load_dt",
        [("t0", 2, 1, DAY, NEXT_DAY), ("t1", 2, 2, DAY, DAY)],
    )


def test_ownership_timeline_includes_versions_with_null_card_number(answer):
    cards = [
        (None, "a1", at(0), at(9), "N"),
        (None, None, *ALWAYS_VALID),
        ("c1", "a1", None, at(9), "N"),
    ]
    assert_result(
        answer("card_ownership_timeline", card_hist=cards),
        "card_num account_num acc_valid_to acc_deleted_flg client_id passport_num period_from "
        "period_to",
        [(None, "a1", None, "N", "p1", "P1", at(0), str(at(9)))],
    )


def test_length_audit_counts_code_points_in_inbox_and_selected_workbooks(answer):
    files = drop_files(
        DAY, blacklist=[(DAY, "я" * 15), (DAY, "я" * 15 + " "), (DAY, None)]
    )
    files |= {name.replace("t_", "t "): content for name, content in files.items()}
    landing_rows = [
        (folder, name, True, files[name])
        for folder in ("b1", "inbox")
        for name in files
    ]
    snapshots = [(DAY, "1234567", "POS", None, "😀" * 200)] * 2
    assert_result(
        answer(
            "workbook_length_audit",
            landing_files=landing_rows,
            terminal_snapshots=snapshots,
        ),
        "folder file_dt column_name rows_read null_values overlong_values max_length",
        [
            ("b1", DAY, "passport_num", 3, 1, 1, 16),
            ("inbox", DAY, "terminal_id", 2, 0, 2, 7),
            ("inbox", DAY, "terminal_type", 2, 0, 0, 3),
            ("inbox", DAY, "terminal_city", 2, 2, 0, None),
            ("inbox", DAY, "terminal_address", 2, 0, 0, 200),
        ],
    )
