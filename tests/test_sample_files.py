"""Test ingestion of the raw sample files against a minimal, independent reference parser."""

import html
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, time, timedelta

import pytest

from nightledger.plain_sql import load_plain_sql
from nightledger.plans.queries import branch_drop_ingest
from nightledger.sources.queries import blacklist_workbook_scan, terminal_workbook_scan
from tests.branch_model import BranchDelivery, simulate_sequential_load
from tests.support import HEADER, to_multiset, run_sql

VALID_LINE = re.compile(
    r"[^;]{0,11};([\d :-]{19});(-?\d{1,16}(?:,\d\d?)?)?;[^;]{0,20};[^;]{0,8};[^;]{0,8};[^;]{0,6}"
)


@pytest.fixture(scope="module")
def contents(large_data):
    files = run_sql(large_data, "SELECT folder, file_name, content FROM landing_files")
    return {(folder, name): content for folder, name, content in files}


def read_sheet_rows(content, columns):
    """Return the first sheet's data rows by row number (numbers as floats), or None if not a ZIP."""
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    cells = re.findall(
        rf'<c r="([{columns}])(\d+)"(.*?)>(.*?)</c>', parts[f"xl/{sheet_path}"], re.S
    )

    def extract_text(markup):
        return html.unescape(re.sub("<.*?>", "", markup))

    rows = defaultdict(lambda: [None] * len(columns))
    for column, row_number, attrs, markup in cells:
        value = extract_text(
            shared_strings[int(extract_text(markup))] if 't="s"' in attrs else markup
        )
        if value and row_number != "1":
            rows[int(row_number)][columns.index(column)] = (
                value if "t=" in attrs else float(value)
            )
    return rows


def parse_entry_date(cell):
    if isinstance(cell, float):
        return datetime(1899, 12, 30) + timedelta(seconds=int(cell * 86_400 + 0.5))
    return None


def parse_delivery(folder, day, files):
    if len(files) < 3:
        return BranchDelivery(folder, day, fault="incomplete")
    blacklist = read_sheet_rows(files["passport_blacklist"], "AB")
    terminals = read_sheet_rows(files["terminals"], "ABCD")
    try:
        lines = files["transactions"].decode("utf-8-sig").splitlines()
        matches = [
            VALID_LINE.fullmatch(line) for line in lines if line not in ("", HEADER)
        ]
        amounts = [
            match[2] or "" for match in matches if datetime.fromisoformat(match[1])
        ]
        entry_timestamps = [parse_entry_date(cell) for cell, _ in blacklist.values()]
        snapshot = list(map(tuple, terminals.values()))
    except (AttributeError, TypeError, ValueError):
        return BranchDelivery(folder, day, fault="damaged")
    entries = [
        (ts.date(), None) for ts in entry_timestamps if ts and ts.time() == time.min
    ]
    return BranchDelivery(
        folder, day, amounts, entries, snapshot, None if lines else "damaged"
    )


def test_terminal_workbook_scan_matches_reference(spark, large_data, contents):
    expected = [
        (folder, name, row_number, *cells)
        for (folder, name), content in contents.items()
        if re.fullmatch(r"terminals.*\.xlsx", name)
        for row_number, cells in (read_sheet_rows(content, "ABCD") or {}).items()
    ]
    assert expected and to_multiset(
        terminal_workbook_scan(spark, large_data)
    ) == to_multiset(expected)


def test_blacklist_workbook_scan_matches_reference(spark, large_data, contents):
    rows = [
        (folder, name, row_number, parse_entry_date(cell), passport)
        for (folder, name), content in contents.items()
        if re.fullmatch(r"passport_blacklist.*\.xlsx", name)
        for row_number, (cell, passport) in (
            read_sheet_rows(content, "AB") or {}
        ).items()
    ]
    expected = [
        (
            *row,
            row[3] is not None
            and f"{row[3]:%d%m%Y %T}" == f"{row[1][-13:-5]} 00:00:00",
        )
        for row in rows
    ]
    assert expected and to_multiset(
        blacklist_workbook_scan(spark, large_data)
    ) == to_multiset(expected)


def test_branch_ingest_matches_reference(spark, large_data, contents):
    deliveries = defaultdict(dict)
    for folder, name, feed, day, status in run_sql(
        large_data, load_plain_sql("file_manifest")
    ):
        if status == "chosen" and folder != "inbox":
            deliveries[folder, day][feed] = contents[folder, name]
    expected = list(
        simulate_sequential_load(
            parse_delivery(*key, deliveries[key]) for key in sorted(deliveries)
        )
    )
    assert {row[2] for row in expected} == {"loaded", "failed"}
    assert to_multiset(branch_drop_ingest(spark, large_data)) == to_multiset(expected)
