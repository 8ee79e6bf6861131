"""Tests for file classification, transaction parsing, workbook decoding and database extracts."""

from datetime import date
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameReader

from nightledger.model import CARDS
from nightledger.operators.rows import create_small_df
from nightledger.sources import queries, workbooks
from nightledger.sources import transaction_feed as feed
from nightledger.sources.bank_data import BankData
from nightledger.sources.changes import changed_rows
from nightledger.sources.database import Database
from nightledger.sources.landing import classify_files, check_day_readiness
from tests.messy_bank import write_tables
from tests.support import (
    DAY,
    HEADER,
    at,
    to_multiset,
    table,
    workbook,
    build_workbook_from_xml,
)

FEED_NAME_TEMPLATES = (
    "transactions_{}.txt",
    "passport_blacklist_{}.xlsx",
    "terminals_{}.xlsx",
)


def line(
    timestamp="2024-03-10 02:30:00",
    amount="1,5",
    trans_id="1",
    rest="c1;PURCHASE;SUCCESS;T1",
):
    return f"{trans_id};{timestamp};{amount};{rest}"


def decode_single_workbook(spark, name, content):
    return workbooks.decode_workbooks(
        create_small_df(spark, [(name, content)], "file_name string, content binary")
    )


def test_classifies_files_by_name(spark):
    statuses = {
        "transactions_29022024.txt": "chosen",
        "transactions 29022024.txt": "shadowed",
        "transactions929022024.txt": "shadowed",
        "terminals𝒳01012024.xlsx": "chosen",
        "terminals\n01012024.xlsx": "shadowed",
        "transactions_29022023.txt": "ignored",
        "transactions_01010000.txt": "ignored",
        "transactions01012024.txt": "ignored",
        "transactions_01012024.xlsx": "ignored",
        "transactions_01012024.txt\n": "ignored",
        "transactions_٠١٠١٢٠٢٤.txt": "ignored",
        "Terminals_01012024.xlsx": "ignored",
    }
    folder_entry = ("in", "terminals_02012024.xlsx", False, None)
    entries = table(
        spark,
        "landing_files",
        [folder_entry, *(("in", n, True, None) for n in statuses)],
    )
    actual = {row.file_name: row.status for row in classify_files(entries).collect()}
    assert actual == {**statuses, folder_entry[1]: "ignored"}


def test_incomplete_day_blocks_later_days_but_missing_day_does_not(spark):
    feed_counts = {
        "gap": {1: 3, 3: 3, 4: 3},
        "hole": {1: 3, 2: 1, 3: 3},
        "stale": {1: 2, 3: 3},
    }
    entries = [
        (folder, template.format(f"0{day}012024"), True, None)
        for folder, days in feed_counts.items()
        for day, count in days.items()
        for template in FEED_NAME_TEMPLATES[:count]
    ]
    readiness_df = check_day_readiness(
        classify_files(table(spark, "landing_files", entries)), date(2024, 1, 1)
    )
    assert {
        (row.folder, row.file_dt.day): row[2:] for row in readiness_df.collect()
    } == {
        ("gap", 1): ("", "already_loaded", None),
        ("gap", 3): ("", "admitted", 1),
        ("gap", 4): ("", "admitted", 2),
        ("hole", 1): ("", "already_loaded", None),
        ("hole", 2): ("passport_blacklist,terminals", "incomplete", None),
        ("hole", 3): ("", "blocked", None),
        ("stale", 1): ("terminals", "incomplete", None),
        ("stale", 3): ("", "blocked", None),
    }


def test_malformed_lines_report_first_validation_error(spark):
    # Synthetic test lines, intentionally malformed.
    bad_times = [
        "",
        "2024-02-30 10:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 23:59:60",
    ]
    bad_times += ["2024-3-10 10:00:00", "2024-03-10T10:00:00", "0000-01-01 00:00:00"]
    bad_amounts = ["1.5", "1,", ",5", "1,555", "+1", "-", " 1", "1e3", "١", "1" * 17]
    expected_reasons = {
        **dict.fromkeys([" ", line() + ";", line(rest="c1")], "field_count"),
        **{line(timestamp, amount="?"): "bad_time" for timestamp in bad_times},
        **{
            line(amount=amount, trans_id="1" * 12): "bad_amount"
            for amount in bad_amounts
        },
        **dict.fromkeys(
            [line(trans_id="1" * 12), line(rest="c1;;;ТЕРМИН7")], "too_long"
        ),
        **dict.fromkeys(
            ["", HEADER, "x;transaction_date", line(rest="c1;;;ТЕРМИ𝒳")], None
        ),
    }
    lines = create_small_df(
        spark, [(text,) for text in expected_reasons], "line string"
    )
    assert {
        row.line: row.reason for row in feed.check_lines(lines).collect()
    } == expected_reasons


def test_text_file_fields_are_parsed_by_position(spark, tmp_path):
    text = "\r\n".join(
        [line(amount="1046,40"), "", line(amount="-" + "9" * 16, rest=' "c;;;')]
    )
    (tmp_path / "transactions 10032024.txt").write_text(text, encoding="utf-8-sig")
    (tmp_path / "notes_10032024.txt").write_text(line())
    valid_df = feed.valid_transactions(
        feed.check_lines(feed.read_lines(spark, [str(tmp_path)]))
    )
    assert to_multiset(valid_df) == to_multiset(
        [
            ("1", at(9000), "c1", "PURCHASE", Decimal("1046.40"), "SUCCESS", "T1", DAY),
            ("1", at(9000), ' "c', None, Decimal("-" + "9" * 16), None, None, DAY),
        ]
    )


def test_lines_round_trip_through_files(spark, tmp_path):
    rows = [
        (DAY, HEADER),
        (DAY, ""),
        (DAY, "ends in a return\r"),
        (date(2024, 1, 2), "a\rb"),
    ]
    folder = str(tmp_path / "files")
    feed.write_lines(create_small_df(spark, rows, "file_dt date, line string"), folder)
    assert to_multiset(feed.read_lines(spark, [folder])) == to_multiset(rows)


@pytest.mark.parametrize("shared", [False, True])
def test_workbook_cells_round_trip(spark, shared):
    rows = [
        (" T1", None, "Омск ", 'a;"b" <&>'),
        (),
        (*[None] * 4, "beyond"),
        (7, "", "x"),
    ]
    rows += [(f"T{n}", "POS", "Тверь", str(n)) for n in range(12_000)]
    result_df = workbooks.terminal_rows(
        decode_single_workbook(spark, "t", workbook(rows, shared=shared))
    )
    expected = [(2, *rows[0]), (5, "7", None, "x", None)]
    expected += [(row_number, *row) for row_number, row in enumerate(rows[4:], start=6)]
    assert to_multiset(result_df.drop("file_name")) == to_multiset(expected)


def test_decodes_workbook_rich_text_formulas_and_escapes(spark):
    rich_text = "<r><t>Ом</t></r><r><t>ск</t></r><rPh><t>phonetic</t></rPh>"
    cells = (
        f'<c t="inlineStr"><is>{rich_text}</is></c><c t="s"><v>0</v></c>'
        '<c t="str"><f>A1</f><v>computed</v></c><c t="s"><v>1</v></c><c r="AA2"><v>1</v></c>'
    )
    shared_strings = f"<si>{rich_text}</si><si><t>a_x000D_b_x005F_x0041_</t></si>"
    content = build_workbook_from_xml(f"<row/><row>{cells}</row>", shared_strings)
    result_df = workbooks.terminal_rows(decode_single_workbook(spark, "t", content))
    assert to_multiset(result_df) == to_multiset(
        [("t", 2, "Омск", "Омск", "computed", "a\rb_x0041_")]
    )


def test_parses_blacklist_date_cells(spark):
    rows = [(DAY, "a "), (45361.5, "b"), (45360.999999, 12), ("45361", "d"), (1e300,)]
    content = workbook([*rows, (None, None, "beyond")])
    result_df = workbooks.blacklist_rows(
        decode_single_workbook(spark, "passport_blacklist_10032024.xlsx", content)
    )
    assert to_multiset(
        result_df.select("entry_ts", "passport_num", "is_new")
    ) == to_multiset(
        [
            (at(0), "a ", True),
            (at(43_200), "b", False),
            (at(0), "12", True),
            (None, "d", False),
            (None, None, False),
        ]
    )


@pytest.mark.parametrize(
    ("scan", "prefix"),
    [
        (queries.terminal_workbook_scan, "terminals"),
        (queries.blacklist_workbook_scan, "passport_blacklist"),
    ],
)
def test_unreadable_workbooks_are_reported_and_skipped(spark, tmp_path, scan, prefix):
    valid_workbook = workbook([("T1", "POS")])
    # Synthetic test files, intentionally corrupted.
    corrupt_workbooks = {
        "empty": b"",
        "cut off": valid_workbook[: len(valid_workbook) // 2],
        "broken midway": build_workbook_from_xml(
            '<row r="2"><c><v>1</v></c></row><row>'
        ),
        "lost string": build_workbook_from_xml(
            '<row r="2"><c t="s"><v>3</v></c></row>'
        ),
    }
    contents = {
        **corrupt_workbooks,
        "good": valid_workbook,
        "header only": workbook([]),
        "no content": None,
    }
    files = [
        (folder, f"{prefix}_x.xlsx", True, content)
        for folder, content in contents.items()
    ]
    files.append(("stray", f"{prefix.title()}_x.xlsx", True, valid_workbook))
    unreadable_path = str(tmp_path / "unreadable")
    result_df = scan(
        spark,
        write_tables(tmp_path, {"landing_files": files}),
        unreadable_path=unreadable_path,
    )
    assert [(row.folder, row.row_no) for row in result_df.collect()] == [("good", 2)]
    assert {row.folder for row in spark.read.parquet(unreadable_path).collect()} == set(
        corrupt_workbooks
    )


def test_extracts_rows_strictly_after_watermark(spark):
    timestamps = {"at": (at(0), None), "after": (at(1), None), "none": (None, None)}
    timestamps |= {"updated": (at(-5), at(2)), "update decides": (at(9), at(0))}
    cards = table(
        spark, "bank_cards", [(f"{k}  ", " a\t ", *v) for k, v in timestamps.items()]
    )
    extracted_df = changed_rows(cards, CARDS, mark=at(0))
    assert extracted_df.columns == ["card_num", "account_num", "start_dt"]
    assert to_multiset(extracted_df) == to_multiset(
        [("after", " a\t", at(1)), ("updated", " a\t", at(2))]
    )
    assert changed_rows(cards, CARDS).count() == len(timestamps)


@pytest.mark.parametrize("connections", [1, 4, 500])
def test_partitioned_jdbc_read_returns_each_row_once(
    spark, monkeypatch, tmp_path, connections
):
    keys = [None, "it's", "it's", *["hot"] * 30, *map(str, range(40))]
    folder = write_tables(
        tmp_path, {"bank_cards": [(k, "a", at(0), None) for k in keys]}
    )

    def fake_jdbc(_, url, source, predicates, properties):
        """Simulate the JDBC reader by running the same SQL on the Parquet file with DuckDB."""
        source = source.replace("info.cards", f"'{folder}/bank_cards.parquet'")
        partition_queries = (
            f"SELECT * FROM {source} WHERE {predicate}"
            for predicate in predicates or ["true"]
        )
        arrow_table = pa.concat_tables(
            duckdb.sql(query).to_arrow_table() for query in partition_queries
        )
        return spark.createDataFrame(arrow_table.select([0, 1]))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    # The JDBC URL is a placeholder; no connection is opened.
    cards = Database(spark, "jdbc:example:bank", connections=connections).source(CARDS)
    assert to_multiset(cards) == to_multiset(
        BankData(spark, folder).source(CARDS).select(*cards.columns)
    )
