"""Test the nightly run end to end on real files, starting from an empty warehouse."""

import json
import logging
import re
from datetime import timedelta

import pytest

from nightledger import cli, model
from nightledger.defaults import FILE_WATERMARK, SOURCE_WATERMARK
from nightledger.plain_sql import load_plain_sql
from nightledger.plans import control
from nightledger.plans.nightly import DECLARED_TABLES, run_nightly
from nightledger.plans.notices import INBOX_NOTICES, read_notices
from nightledger.sources.bank_data import BankData
from nightledger.sources.inbox import FolderInbox
from nightledger.storage.warehouse import Warehouse
from tests.messy_bank import write_tables
from tests.support import (
    DAY,
    LONG_AGO,
    at,
    to_multiset,
    client,
    drop_files,
    make_feed_line,
    run_sql,
    stopping_at,
)

DAYS = [DAY + timedelta(n) for n in range(3)]
RUN_TIME = at(4 * 86_400)
TERMINALS = [
    ("A", "POS", "Омск", "1"),
    ("B", "ATM", "Тверь", "2"),
    (None, "POS", "Омск", "3"),
]
PROBING = [make_feed_line(86_390 + n, str(50 - n), result="REJECT") for n in range(3)]
DELIVERIES = [
    drop_files(
        DAYS[0],
        [make_feed_line(0), make_feed_line(60, terminal="B"), *PROBING],
        [],
        TERMINALS,
    ),
    drop_files(
        DAYS[1], [make_feed_line(86_400), "cut;off"], [(DAYS[0], "P1")], TERMINALS[:1]
    ),
    drop_files(
        DAYS[2], [make_feed_line(180_000)], [(DAYS[0], "P1"), (DAYS[2], "P1")], []
    ),
]
EXPECTED_FINDINGS = [(at(60), 3), (at(86_400), 4), (at(180_000), 1), (at(180_000), 2)]


class PipelineEnvironment:
    """Test environment with source tables, an inbox and a warehouse under one directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.location = str(base_dir / "warehouse")
        self.inbox.mkdir()
        tables = {
            "bank_cards": [
                ("c1  ", "a1", LONG_AGO, None),
                (None, "a1", LONG_AGO, None),
            ],
            "bank_accounts": [("a1", DAYS[1], "p1", LONG_AGO, None)],
            "bank_clients": [(*client(), LONG_AGO, at(-5))],
        }
        self.source = write_tables(base_dir, tables)

    def deliver(self, *deliveries):
        for files in deliveries:
            for name, content in files.items():
                (self.inbox / name).write_bytes(content)

    def run(self, run_time=RUN_TIME):
        source = BankData(self.spark, self.source).source
        return run_nightly(self.spark, source, str(self.inbox), self.location, run_time)

    def command(self, name, *options):
        cli.main([name, "--warehouse", self.location, *options])

    @property
    def warehouse(self):
        return Warehouse(self.spark, self.location)

    def notices(self):
        notices_df = read_notices(self.warehouse, INBOX_NOTICES)
        return to_multiset(notices_df.select("file_name", "file_dt", "status"))

    def contents(self):
        warehouse = self.warehouse
        tables = {
            table for d in model.DIMENSIONS for table in (d.history, d.quarantine)
        }
        tables.update(DECLARED_TABLES)
        rows_by_table = {
            table.name: to_multiset(warehouse.read(table)) for table in tables
        }
        return (
            rows_by_table,
            warehouse.control(control.LOAD_WATERMARKS),
            control.pending_days(warehouse),
        )


@pytest.fixture
def site(spark, tmp_path):
    return PipelineEnvironment(spark, tmp_path)


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    env = PipelineEnvironment(spark, tmp_path_factory.mktemp("clean"))
    env.deliver(*DELIVERIES)
    env.report = env.run()
    return env


def test_latest_report_contains_findings_from_all_four_rules(clean):
    expected = [
        (event_time, "P1", "Li Al Jo", "555", rule, DAYS[2])
        for event_time, rule in EXPECTED_FINDINGS
    ]
    assert to_multiset(clean.report) == to_multiset(expected)


def test_watermarks_advance_and_invalid_input_is_quarantined(clean):
    rows_by_table, watermarks, pending_days = clean.contents()
    assert (watermarks["clients"], watermarks[control.DAILY_FILES]) == (
        str(at(-5)),
        str(at(2 * 86_400)),
    )
    assert pending_days == []
    assert rows_by_table["rejected_lines"] == to_multiset(
        [(DAYS[1], "field_count", "cut;off")]
    )
    assert rows_by_table["cards_quarantine"] == to_multiset(
        [(None, "a1", LONG_AGO, None)]
    )
    assert rows_by_table["terminals_quarantine"] == to_multiset(
        [(DAYS[0], *TERMINALS[2])]
    )


def test_header_only_snapshot_deletes_all_terminals(clean):
    audit_df = (
        clean.warehouse.read(model.FILE_AUDIT).filter("feed = 'terminals'").drop("feed")
    )
    assert to_multiset(audit_df) == to_multiset(
        [(DAYS[0], 3, 2, 1), (DAYS[1], 1, 1, 0), (DAYS[2], 0, 1, 0)]
    )


def test_nightly_run_is_idempotent(clean):
    before = clean.contents()
    assert clean.run().isEmpty()
    assert clean.run(RUN_TIME + timedelta(1)).isEmpty()
    assert clean.contents() == before


def test_incremental_runs_match_single_batch_run(site, clean):
    for day_offset, files in enumerate(DELIVERIES):
        site.deliver(files)
        site.run(RUN_TIME + timedelta(day_offset))
    assert site.contents() == clean.contents()


def test_run_interrupted_after_each_load_matches_clean_run(site, clean):
    site.deliver(*DELIVERIES)
    # Load order: table creation, three dimension merges, file ingestion, then reports.
    for _ in range(5):
        with stopping_at(1):
            site.run()
        assert site.warehouse.read(model.FRAUD_REPORT).isEmpty()
    assert control.pending_days(site.warehouse) == DAYS
    site.run()
    assert site.contents() == clean.contents()


def test_corrupt_workbook_blocks_its_day_until_redelivered(site, clean, caplog):
    # The workbook is synthetic test data and is intentionally corrupt.
    site.deliver(
        *DELIVERIES,
        {f"terminals_{DAYS[1]:%d%m%Y}.xlsx": b"not a workbook", "notes.txt": b"-"},
    )
    with caplog.at_level(logging.INFO, logger="nightledger"):
        site.run()
    assert control.loaded_days(site.warehouse) == DAYS[:1]
    assert "unreadable" in caplog.text
    assert site.notices() == to_multiset(
        [
            ("notes.txt", None, "ignored"),
            (None, DAYS[1], "unreadable"),
            (None, DAYS[2], "blocked"),
        ]
    )
    site.deliver(*DELIVERIES)
    site.run()
    assert site.contents() == clean.contents()


def test_unexpected_files_and_skipped_days_are_reported_without_changing_data(
    site, clean
):
    site.deliver(*DELIVERIES)
    site.run()
    unexpected_files = {f"stray {number}.txt": b"-" for number in range(250)}
    incomplete_day, *blocked_days = (DAYS[2] + timedelta(n) for n in range(1, 5))
    site.deliver(
        unexpected_files,
        dict(list(drop_files(incomplete_day).items())[:2]),
        *map(drop_files, blocked_days),
    )
    site.run()
    assert site.notices() == to_multiset(
        [
            *((name, None, "ignored") for name in unexpected_files),
            *((None, day, "already_loaded") for day in DAYS),
            (None, incomplete_day, "incomplete"),
            *((None, day, "blocked") for day in blocked_days),
        ]
    )
    assert site.contents() == clean.contents()


def test_restart_defaults_to_interrupted_run_time_for_deletions(site, tmp_path):
    site.run()
    write_tables(tmp_path, {})
    interrupted_run_time = RUN_TIME + timedelta(1)
    with stopping_at(2):
        site.run(interrupted_run_time)
    site.command("nightly", "--source", site.source, "--inbox", str(site.inbox))
    for dimension in model.SOURCE_DIMENSIONS:
        deleted_df = site.warehouse.read(dimension.history).filter("deleted_flg = 'Y'")
        assert to_multiset(deleted_df.select("effective_from")) == to_multiset(
            [(interrupted_run_time,)]
        )
    with site.warehouse.load() as load:
        assert control.begin_run(load, "nightly", None) > interrupted_run_time


@pytest.mark.parametrize("separator", [" ", "*", "%"])
def test_file_names_allow_any_separator_before_date(spark, site, separator):
    renamed_files = {
        re.sub(r"_(?=\d)", separator, name): content
        for name, content in DELIVERIES[1].items()
    }
    site.deliver(DELIVERIES[0], renamed_files)
    feeds = FolderInbox(spark, str(site.inbox)).read(DAYS[1:2])
    assert [df.count() for df in (feeds.lines, feeds.blacklist, feeds.terminals)] == [
        3,
        1,
        1,
    ]


@pytest.mark.parametrize("command", ["adopt", "migrate"])
def test_next_report_includes_adopted_findings(site, messy_data, command):
    watermark_args = (
        "--source-mark",
        str(SOURCE_WATERMARK),
        "--file-mark",
        str(FILE_WATERMARK),
    )
    site.command(command, "--data", messy_data, *watermark_args)
    site.deliver(drop_files(FILE_WATERMARK + timedelta(5)))
    prior_findings = run_sql(messy_data, load_plain_sql("fraud_report_build"))
    assert to_multiset(site.run().drop("report_dt")) == to_multiset(
        finding[:-1] for finding in prior_findings
    )


def test_merges_sources_when_inbox_is_empty(site):
    assert site.run().isEmpty()
    assert site.warehouse.read(model.CARDS.history).count() == 1


def test_cli_runs_nightly_and_maintenance_commands(site, clean, capsys):
    site.deliver(*DELIVERIES)
    site.command("nightly", "--source", site.source, "--inbox", str(site.inbox))
    site.command("report", str(DAYS[1]))
    site.command("resync", "--source", site.source)
    site.command("rebuild")
    site.command("repair")
    assert site.contents() == clean.contents()
    capsys.readouterr()
    site.command("status")
    assert json.loads(capsys.readouterr().out)["pending_days"] == []


def test_warehouse_supports_ad_hoc_sql_and_named_queries(spark, clean, tmp_path):
    counts_path = str(tmp_path / "counts")
    ranking_path = str(tmp_path / "ranking")
    statement = "SELECT count(*) AS findings FROM fraud_report GROUP BY report_dt"
    clean.command("sql", statement, "--output", counts_path)
    assert to_multiset(spark.read.parquet(counts_path)) == to_multiset(
        [(1,), (2,), (4,)]
    )
    cli.main(
        [
            "query",
            "client_risk_ranking",
            "--data",
            clean.location,
            "--output",
            ranking_path,
        ]
    )
    assert to_multiset(
        spark.read.parquet(ranking_path).select("client_id", "rules_hit")
    ) == to_multiset([("p1", 4)])


def test_live_mode_waits_for_complete_daily_delivery(site, clean):
    first_file, *rest = DELIVERIES[1].items()
    for deliveries, expected_days in (
        ([DELIVERIES[0], dict([first_file])], DAYS[:1]),
        ([dict(rest), DELIVERIES[2]], DAYS),
    ):
        site.deliver(*deliveries)
        site.command("live", "--source", site.source, "--inbox", str(site.inbox))
        assert control.loaded_days(site.warehouse) == expected_days
    assert site.contents() == clean.contents()
