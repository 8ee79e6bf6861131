"""Helpers for building small test inputs and comparing results regardless of row order."""

import io
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from unittest.mock import patch
from xml.sax.saxutils import escape

import duckdb
import pytest

from nightledger.functions.versions import OPEN_END
from nightledger.model import Ledger
from nightledger.operators.rows import create_small_df
from nightledger.sources.bank_data import SCHEMAS
from nightledger.storage.folder import Folder

DAY = date(2024, 3, 10)
MIDNIGHT = datetime(2024, 3, 10)
LONG_AGO = datetime(2020, 1, 1)
ALWAYS_VALID = (LONG_AGO, OPEN_END, "N")
HEADER = "id;transaction_date;amount;card;type;result;terminal"

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def table(spark, name, rows):
    return create_small_df(spark, rows, SCHEMAS[name])


def payment(
    seconds,
    amt=100,
    result="SUCCESS",
    terminal="A",
    card="c1",
    trans_id=None,
    loaded=None,
):
    timestamp = None if seconds is None else at(seconds)
    amount = None if amt is None else Decimal(amt)
    load_dt = loaded or (timestamp or MIDNIGHT).date()
    trans_id = trans_id or f"t{seconds}"
    return (
        trans_id,
        timestamp,
        card,
        "PURCHASE",
        amount,
        result,
        terminal,
        load_dt,
        None,
    )


def client(
    client_id="p1", passport="P1", expires=None, phone="555", names=("Li", "Al", "Jo")
):
    return (client_id, *names, date(1990, 1, 1), passport, expires, phone)


def ledger(spark, payments, *, cards=None, accounts=None, clients=None, blacklist=()):
    """Build a ledger with terminals in two cities; default to one valid card, account and client."""
    terminals = [
        (city, "POS", f"City {city}", "Main St", *ALWAYS_VALID) for city in "AB"
    ]
    return Ledger(
        table(spark, "card_transactions", payments),
        table(spark, "card_hist", cards or [("c1", "a1", *ALWAYS_VALID)]),
        table(spark, "account_hist", accounts or [("a1", None, "p1", *ALWAYS_VALID)]),
        table(spark, "client_hist", clients or [(*client(), *ALWAYS_VALID)]),
        table(spark, "terminal_hist", terminals),
        create_small_df(spark, blacklist, "passport_num string, entry_dt date"),
    )


def to_multiset(rows):
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{v:.8e}" if isinstance(v, float) else v for v in row) for row in rows
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(statement).fetchall()


def workbook(rows, *, shared=False):
    """Build an XLSX file with a header and ``rows``. Dates become serials; nulls are omitted."""
    shared_strings = []

    def render_cell(address, value):
        if value is None:
            return ""
        if isinstance(value, date):
            value = (value - date(1899, 12, 30)).days
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    rows_xml = ""
    for row_num, row in enumerate([("header",), *rows], start=1):
        cells = "".join(
            render_cell(f"{column}{row_num}", value)
            for column, value in zip("ABCDE", row)
        )
        rows_xml += f'<row r="{row_num}">{cells}</row>'
    return build_workbook_from_xml(rows_xml, "".join(shared_strings))


def build_workbook_from_xml(rows_xml, shared_strings_xml=""):
    """Build an XLSX file whose first sheet is sheet2.xml, with a dummy sheet in sheet1.xml."""
    dummy_row = '<row r="2"><c r="A2"><v>404</v></c></row>'
    targets = {"w2": "worksheets/sheet2.xml", "w1": "/xl/worksheets/sheet1.xml"}
    relationships = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{target}"/>'
        for rel_id, target in targets.items()
    )
    sheets = "".join(f'<sheet name="{rel_id}" r:id="{rel_id}"/>' for rel_id in targets)
    parts = {
        "xl/workbook.xml": (
            "workbook",
            f'<sheets xmlns:r="{_RELATIONSHIPS_NS}">{sheets}</sheets>',
        ),
        "xl/_rels/workbook.xml.rels": ("Relationships", relationships),
        "xl/worksheets/sheet1.xml": (
            "worksheet",
            f"<sheetData>{dummy_row}</sheetData>",
        ),
        "xl/worksheets/sheet2.xml": ("worksheet", f"<sheetData>{rows_xml}</sheetData>"),
        "xl/sharedStrings.xml": ("sst", shared_strings_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for name, (root, body) in parts.items():
            package.writestr(name, f'<{root} xmlns="{_SPREADSHEET_NS}">{body}</{root}>')
    return buffer.getvalue()


@contextmanager
def stopping_at(load_number, *, after_publishing=False):
    """Simulate a process crash at load ``load_number`` (zero-based) within the block."""
    original_publish = Folder.publish_text
    load_counter = count()

    def publish_until_crash(folder, name, text):
        load_index = next(load_counter)
        if load_index < load_number + after_publishing:
            original_publish(folder, name, text)
        if load_index >= load_number:
            raise InterruptedError("stopped by the test")

    with patch.object(Folder, "publish_text", publish_until_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def drop_files(day, lines=(), blacklist=(), terminals=()):
    """Return the contents of a day's three landing files, keyed by file name."""
    return {
        f"transactions_{day:%d%m%Y}.txt": "\n".join([HEADER, *lines, ""]).encode(),
        f"passport_blacklist_{day:%d%m%Y}.xlsx": workbook(blacklist),
        f"terminals_{day:%d%m%Y}.xlsx": workbook(terminals, shared=True),
    }


def make_feed_line(seconds, amount="10,5", terminal="A", result="SUCCESS", card="c1"):
    return f"t{seconds};{at(seconds)};{amount};{card};PURCHASE;{result};{terminal}"
