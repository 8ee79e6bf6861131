"""Boundary tests for the four fraud rules."""

from dataclasses import replace
from datetime import timedelta

import pytest

from nightledger.fraud import report, rules
from nightledger.functions.versions import OPEN_END
from tests.support import (
    ALWAYS_VALID,
    DAY,
    LONG_AGO,
    MIDNIGHT,
    at,
    to_multiset,
    client,
    ledger,
    payment,
    table,
)

YESTERDAY = DAY - timedelta(1)
TOMORROW = DAY + timedelta(1)
RESULT_CODES = {"S": "SUCCESS", "R": "REJECT", "s": "success", "-": None}

# Each case pairs transactions, as second:terminal:result, with the seconds expected to be flagged.
CITY_CASES = {
    "exactly one hour": ("0:A:S 3600:B:S", [3600]),
    "one second too late": ("0:A:S 3601:B:S", []),
    "same second": ("0:A:S 0:B:S", [0, 0]),
    "other city was rejected": ("0:A:R 60:B:S", []),
    "result in lower case": ("0:A:s 60:B:S", []),
    "own terminal unknown": ("0:A:S 60:B:S 120:?:S", [60, 120]),
    "unknown is not a city": ("0:A:S 60:?:S", []),
    "across midnight": ("86000:A:S 86500:B:S", [86500]),
    "other city ages out": ("0:A:S 10:B:S 3600:B:S 3601:B:S", [10, 3600]),
    "while the clocks jump": ("5400:A:S 10800:B:S", []),
}

# Transactions are encoded as second:amount:result.
PROBING_CASES = {
    "exactly twenty minutes": ("0:400:R 60:300:R 120:200:R 1200:100:S", [1200]),
    "one second too late": ("0:400:R 60:300:R 120:200:R 1201:100:S", []),
    "equal step": ("0:400:R 60:400:R 120:200:R 180:100:S", []),
    "final amount not lower": ("0:400:R 60:300:R 120:200:R 180:200:S", []),
    "success in the run": ("0:400:R 60:300:S 120:200:R 180:100:S", []),
    "smaller fourth attempt": ("0:50:S 30:400:R 60:300:R 120:200:R 180:100:S", []),
    "larger fourth attempt": ("0:500:S 30:400:R 60:300:R 120:200:R 180:100:S", [180]),
    "fourth attempt too old": ("0:50:S 30:400:R 60:300:R 120:200:R 1201:100:S", [1201]),
    "failure in the same second": ("0:400:R 60:300:R 180:200:R 180:100:S", []),
    "missing result fails": ("0:400:- 60:300:s 120:200:R 180:100:S", [180]),
    "missing amount passes": ("0:200:R 60:-:R 120:300:R 180:100:S", [180]),
    "no earlier amount": ("0:-:R 60:-:R 120:-:R 180:100:S", []),
    "no own amount": ("0:400:R 60:300:R 120:200:R 180:-:S", []),
    "two successes in one second": (
        "0:400:R 60:300:R 120:200:R 180:100:S 180:150:S",
        [180, 180],
    ),
    "ties follow the ids": ("0:900:R 0:800:R 0:400:R 0:300:R 0:200:R 1:100:S", [1]),
    "across midnight": ("86300:400:R 86350:300:R 86399:200:R 86400:100:S", [86400]),
}


def collect_flagged_seconds(spark, cases, column, rule):
    """Return the flagged seconds per case, running all cases in one job with one card per case."""
    transactions = []
    for card, (spec, _) in cases.items():
        for index, (second, value, result) in enumerate(
            item.split(":") for item in spec.split()
        ):
            fields = {
                column: None if value == "-" else value,
                "result": RESULT_CODES[result],
            }
            transactions.append(
                payment(int(second), card=card, trans_id=str(index), **fields)
            )
    cards = [(card, "a1", *ALWAYS_VALID) for card in cases]
    flagged_rows = (
        rules.compute_rule_flags(ledger(spark, transactions, cards=cards))
        .filter(rule.flag)
        .collect()
    )
    return {
        card: sorted(
            (row.trans_date - MIDNIGHT).total_seconds()
            for row in flagged_rows
            if row.card_num == card
        )
        for card in cases
    }


def collect_event_types(tables, days=(DAY,), **options):
    return sorted(
        row.event_type for row in report.findings(tables, days, **options).collect()
    )


@pytest.mark.parametrize(
    ("cases", "column", "rule"),
    [
        (CITY_CASES, "terminal", rules.Rule.MULTI_CITY),
        (PROBING_CASES, "amt", rules.Rule.PROBING),
    ],
)
def test_behavioural_rules(either_spark, cases, column, rule):
    expected = {name: seconds for name, (_, seconds) in cases.items()}
    assert collect_flagged_seconds(either_spark, cases, column, rule) == expected


@pytest.mark.parametrize(
    ("expiry", "expected"), [(YESTERDAY, [1, 2]), (DAY, []), (None, [])]
)
def test_documents_are_valid_through_expiry_date(spark, expiry, expected):
    accounts = [("a1", expiry, "p1", *ALWAYS_VALID)]
    clients = [(*client(expires=expiry), *ALWAYS_VALID)]
    tables = ledger(spark, [payment(86399)], accounts=accounts, clients=clients)
    assert collect_event_types(tables) == expected


def test_each_active_blacklist_entry_produces_finding(spark):
    entries = [
        ("P1", YESTERDAY),
        ("P1", DAY),
        ("P1", DAY),
        ("P1", TOMORROW),
        ("P1 ", DAY),
    ]
    expired_clients = [(*client(expires=YESTERDAY), *ALWAYS_VALID)]
    assert collect_event_types(
        ledger(spark, [payment(0)], clients=expired_clients, blacklist=entries)
    ) == [1, 1, 1]


def test_reports_deleted_account_but_not_deleted_card(spark):
    accounts = [
        ("a1", None, "p1", LONG_AGO, at(9), "N"),
        ("a1", None, "p1", at(10), OPEN_END, "Y"),
    ]
    cards = [("c1", "a1", LONG_AGO, at(19), "N"), ("c1", "a1", at(20), OPEN_END, "Y")]
    tables = ledger(
        spark, map(payment, (9, 10, 19, 20)), cards=cards, accounts=accounts
    )
    findings = report.findings(tables, [DAY]).select("event_dt", "event_type")
    assert to_multiset(findings) == to_multiset([(at(10), 2), (at(19), 2)])


def test_overlapping_terminal_versions_flag_transaction_once(spark):
    versions = [
        ("A", "POS", city, "Main St", *ALWAYS_VALID)
        for city in ("Omsk", "OMSK", "Omsk ")
    ]
    tables = replace(
        ledger(spark, [payment(0)]), terminals=table(spark, "terminal_hist", versions)
    )
    assert collect_event_types(tables) == [3]


def test_full_name_trims_only_trailing_spaces(spark):
    names = [
        ("Li", None, "Jo"),
        ("Li", "Al", None),
        (None, "Al", "Jo"),
        (None, None, None),
    ]
    tables = ledger(
        spark, [payment(0)], clients=[(*client(names=n), *ALWAYS_VALID) for n in names]
    )
    full_names = {row.fio for row in rules.compute_rule_flags(tables).collect()}
    assert full_names == {"Li  Jo", "Li Al", " Al Jo", ""}


def test_lookback_includes_day_before_report_range(spark):
    tables = ledger(spark, [payment(-20, terminal="B"), payment(-10), payment(10)])
    assert collect_event_types(tables) == [3]


def test_as_delivered_excludes_rows_loaded_after_report_date(spark):
    tables = ledger(spark, [payment(0, terminal="B", loaded=TOMORROW), payment(10)])
    assert collect_event_types(tables, as_delivered=True) == []
    assert collect_event_types(tables) == [3]


def test_lookback_can_exceed_one_day(either_spark):
    tables = ledger(
        either_spark, [payment(-150_000, terminal="B"), payment(10), payment(60_000)]
    )
    assert collect_event_types(
        tables, lookbacks=rules.Lookbacks(multi_city=200_000)
    ) == [3]


def test_cumulative_reports_include_each_earlier_finding_once(spark):
    days = [YESTERDAY, DAY, TOMORROW]
    tables = ledger(spark, map(payment, (-1, 0, 86400)), blacklist=[("P1", YESTERDAY)])
    reports = report.build_cumulative_reports(report.findings(tables, days), days)
    assert to_multiset(reports.groupBy("report_dt").count()) == to_multiset(
        zip(days, (1, 2, 3))
    )
