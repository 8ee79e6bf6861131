"""Generate a small synthetic bank dataset with frequent data quality issues of every kind.

Low-cardinality keys and timestamps make ties, overlaps and boundary cases common. Every nullable
column is sometimes null, and rows are duplicated at random.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from nightledger.defaults import RUN_TIME, SOURCE_WATERMARK
from nightledger.functions.versions import OPEN_END
from nightledger.sources.bank_data import SCHEMAS
from tests.support import HEADER, LONG_AGO

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "boolean": pa.bool_(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
}
_SECOND = timedelta(seconds=1)
_STORED_DAYS = [date(2024, 3, day) for day in (9, 10, 11, 14, 15, 16, 21, 22, 28)]
_FILE_DAYS = [date(2024, 3, 28), date(2024, 3, 29), date(2024, 3, 30), date(2024, 4, 1)]
_GAP_SECONDS = (0, 0, 0, 1, 1, 60, 60, 299, 300, 600, 900, 1200, 1201, 2400, 3600, 3601)
_CARDS = [f"c{n}" for n in range(10)]
_ACCOUNTS = [f"a{n}" for n in range(8)]
_CLIENTS = [f"p{n}" for n in range(12)]
_TERMINALS = [f"T{n}" for n in range(7)] + ["c1"]
_PASSPORTS = [f"P{n}" for n in range(30)] + ["", "P1 "]


def write_tables(data_dir, tables):
    """Write every bank table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = (column.split(" ") for column in ddl.split(", "))
        schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_messy_bank(data_dir, seed):
    return write_tables(data_dir, _MessyBankGenerator(seed).tables())


class _MessyBankGenerator(random.Random):
    def tables(self):
        lines = [(day, line) for day in _FILE_DAYS for line in self.lines(day)]
        name_templates = (
            "transactions_{}.txt",
            "passport_blacklist_{}.xlsx",
            "terminals_{}.xlsx",
        )
        return {
            "bank_cards": self.source(_CARDS, self.card),
            "bank_accounts": self.source(_ACCOUNTS, self.account),
            "bank_clients": self.source(_CLIENTS, self.client),
            "card_hist": self.history(_CARDS, self.card),
            "account_hist": self.history(_ACCOUNTS, self.account),
            "client_hist": self.history(_CLIENTS, self.client),
            "terminal_hist": [
                v for v in self.history(_TERMINALS, self.terminal) if v[-3]
            ],
            "card_transactions": self.repeat(
                (*row, self.delivery(day), self.choice([True, False, False, None]))
                for day in _STORED_DAYS
                for row in self.payments(day)
            ),
            "transaction_lines": [(3 * n, *line) for n, line in enumerate(lines)],
            "terminal_snapshots": self.repeat(
                (day, *row)
                for day in _FILE_DAYS
                for row in self.snapshot(_TERMINALS, self.terminal)
            ),
            "blacklist_drops": self.repeat(self.listing() for _ in range(40)),
            "landing_files": [
                ("inbox", template.format(f"{day:%d%m%Y}"), True, None)
                for day in _FILE_DAYS
                for template in (*name_templates, "terminals-{}.xlsx", "notes_{}.txt")
            ],
        }

    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def repeat(self, rows):
        return [row for row in rows for _ in range(1 + (self.random() < 0.1))]

    def variant(self, key):
        """Return a generator with one of two seeds per key, so that attribute values recur."""
        return _MessyBankGenerator(f"{key}/{self.random() < 0.6}")

    def expiry(self):
        return self.choice(
            [None, None, date(2024, 3, 14), date(2024, 3, 29), date(2024, 4, 28)]
        )

    def card(self, key):
        rng = self.variant(key)
        return (key, rng.maybe(rng.choice(_ACCOUNTS)))

    def account(self, key):
        rng = self.variant(key)
        return (key, rng.expiry(), rng.maybe(rng.choice(_CLIENTS)))

    def client(self, key):
        rng = self.variant(key)
        names = (
            ["Ёлкин", "ёлкина", "Елкина", "Палкин"],
            ["Ян", "Яна", None],
            ["Ильич", None],
        )
        birth_date = rng.choice([date(1900, 1, 1), date(1990, 5, 5)])
        passport, phone = (rng.maybe(rng.choice(_PASSPORTS)) for _ in range(2))
        return (
            key,
            *map(rng.choice, names),
            rng.maybe(birth_date),
            passport,
            rng.expiry(),
            phone,
        )

    def terminal(self, key):
        rng = self.variant(key)
        city = rng.choice(["Омск", "Омск", "ОМСК", "Омск ", "Тверь", None])
        return (key, rng.choice(["POS", "ATM", None]), city, rng.maybe('ул. "Мира"; 1'))

    def snapshot(self, keys, make_row):
        sampled_keys = [
            key for key in keys for _ in range(self.choice([0, 1, 1, 1, 2]))
        ]
        return [make_row(key) for key in (*sampled_keys, None)]

    def source(self, keys, make_row):
        timestamps = [None, LONG_AGO, SOURCE_WATERMARK, SOURCE_WATERMARK + _SECOND]
        timestamps += [datetime(2024, 3, 30), RUN_TIME]
        return self.repeat(
            (
                *(self.pad(value) for value in row),
                self.choice(timestamps),
                self.choice(timestamps),
            )
            for row in self.snapshot([*keys, "new"], make_row)
        )

    def pad(self, value):
        return value + " " * self.randrange(3) if isinstance(value, str) else value

    def instant(self, days):
        midnight = datetime.combine(self.choice(days), time.min)
        return midnight + self.choice([0, 1, 600, -1]) * _SECOND

    def history(self, keys, make_row):
        versions = []
        for key in (*keys, None):
            days = _STORED_DAYS + _FILE_DAYS[:3]
            n_changes = self.choice([0, 1, 3, 6])
            starts = [LONG_AGO, *sorted(self.instant(days) for _ in range(n_changes))]
            for start, end in zip(
                starts, [*(s - _SECOND for s in starts[1:]), OPEN_END]
            ):
                end = self.choices([end, OPEN_END, self.instant(days)], [8, 1, 1])[0]
                deleted_flag = "Y" if self.random() < 0.15 else "N"
                versions.append((*make_row(key), self.maybe(start), end, deleted_flag))
        return self.repeat(versions)

    def payments(self, day):
        """Yield bursts near midnight, mostly decreasing in amount, at the rule 3 and 4 thresholds."""
        for card in self.sample([*_CARDS, "c1 ", None], 7):
            timestamp = self.instant([day]) - self.choice(_GAP_SECONDS) * _SECOND
            amount = 40
            gaps = self.choice([_GAP_SECONDS, _GAP_SECONDS[:9]])
            for _ in range(self.randrange(4, 24)):
                timestamp += self.choice(gaps) * _SECOND
                amount += self.choice([-3, -3, -2, -2, -1, -1, 0, 4])
                yield (
                    self.maybe(str(self.randrange(1500))),
                    self.maybe(timestamp, 0.02),
                    card,
                    self.choice(["PURCHASE", "CASHIN", "REFUND", None]),
                    self.maybe(Decimal(amount) / 4),
                    self.choices(["SUCCESS", "REJECT", "success", None], [7, 8, 1, 1])[
                        0
                    ],
                    self.maybe(self.choice([*_TERMINALS, "?"])),
                )

    def delivery(self, day):
        load_date = day + timedelta(self.choice([0, 0, 0, 0, -1, 1, 5]))
        return min(max(load_date, _STORED_DAYS[1]), _STORED_DAYS[-1])

    def lines(self, day):
        lines = [HEADER, "", "1;2"]
        lines += ["1;2024-02-30 00:00:00;1;c;t;r;T", "1;2024-03-29 00:00:00;1.5;;;;"]
        for (
            trans_id,
            timestamp,
            card,
            trans_type,
            amount,
            result,
            terminal,
        ) in self.payments(day):
            fields = (trans_id, timestamp, amount, card, trans_type, result, terminal)
            lines.append(
                ";".join("" if v is None else str(v).replace(".", ",") for v in fields)
            )
        return self.repeat(lines)

    def listing(self):
        day = self.choice(_STORED_DAYS + _FILE_DAYS)
        midnight = datetime.combine(day, time.min)
        entry_time = self.choice(
            [midnight, midnight, midnight + _SECOND, LONG_AGO, None]
        )
        return (day, entry_time, self.maybe(self.choice(_PASSPORTS)))
