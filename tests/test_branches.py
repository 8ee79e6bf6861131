"""Check ingestion of raw branch files against a sequential reference implementation."""

import random
from datetime import timedelta

from nightledger import cli, model
from nightledger.plans import branches
from nightledger.plans.notices import BRANCH_NOTICES, read_notices
from nightledger.plans.queries import branch_drop_ingest
from nightledger.sources.queries import branch_file_faults
from tests.branch_model import BranchDelivery, simulate_sequential_load
from tests.messy_bank import write_tables
from tests.support import (
    DAY,
    at,
    to_multiset,
    drop_files,
    make_feed_line,
    ledger,
    payment,
    stopping_at,
    table,
)

DAYS = [DAY + timedelta(n) for n in range(4)]
TABLES = (
    branches.BRANCH_TRANSACTIONS,
    branches.BRANCH_BLACKLIST,
    branches.BRANCH_TERMINALS,
    branches.BRANCH_QUARANTINE,
    branches.BRANCH_MARKS,
)

# Synthetic file corruptions used for fault injection.
FILE_CORRUPTIONS = (
    lambda _: None,
    lambda _: b"",
    lambda content: content[:-30] + b"\n;",
    lambda content: content[:9] + b"\xff",
)


def generate_random_deliveries(
    seed, faults=(None,) * 8 + ("damaged", "damaged", "incomplete")
):
    rng = random.Random(seed)

    def generate_list(factory):
        return [factory() for _ in range(rng.choice([0, 2, 5, 12]))]

    return [
        BranchDelivery(
            f"branch_{branch_id}",
            day,
            generate_list(lambda: rng.choice(["", "1,5", "-20", "300,25"])),
            generate_list(
                lambda: (rng.choice([*DAYS, "yesterday"]), rng.choice(["P1", None]))
            ),
            generate_list(
                lambda: (rng.choice([*"AAB", None]), "POS", rng.choice(["Омск", None]))
            ),
            rng.choice(faults),
        )
        for branch_id in range(25)
        for day in sorted(rng.sample(DAYS, 3))
    ]


def build_landing_rows(deliveries):
    rng = random.Random(0)
    rows = []
    for delivery in deliveries:
        lines = [
            make_feed_line(n % 3, amount) for n, amount in enumerate(delivery.amounts)
        ]
        files = drop_files(delivery.day, lines, delivery.listed, delivery.terminals)
        feed_name = next(iter(files))
        fault_target = rng.choice(list(files))
        if rng.random() < 0.5:
            files[feed_name] = b"\xef\xbb\xbf" + files[feed_name].replace(
                b"\n", b"\r\n"
            )
        if delivery.fault == "incomplete":
            del files[fault_target]
        elif delivery.fault == "damaged":
            files[fault_target] = rng.choice(FILE_CORRUPTIONS)(files[fault_target])
        else:
            files[feed_name.replace("_", " ")] = b"a shadowed file is never opened"
        rows += [
            (delivery.folder, name, True, content) for name, content in files.items()
        ]
    return rows


def test_branch_ingestion_matches_sequential_load(either_spark, tmp_path):
    deliveries = generate_random_deliveries(1)
    inbox_rows = [("inbox", *row[1:]) for row in build_landing_rows(deliveries[:1])]
    data_dir = write_tables(
        tmp_path, {"landing_files": build_landing_rows(deliveries) + inbox_rows}
    )
    expected = list(simulate_sequential_load(deliveries))
    assert {row[2] for row in expected} == {"loaded", "failed"}
    assert to_multiset(branch_drop_ingest(either_spark, data_dir)) == to_multiset(
        expected
    )


def test_ingestion_resumes_from_per_folder_watermark(spark, warehouse):
    deliveries = generate_random_deliveries(2)
    fixed_deliveries = [delivery._replace(fault=None) for delivery in deliveries]
    files_df, fixed_files_df = (
        table(spark, "landing_files", build_landing_rows(d))
        for d in (deliveries, fixed_deliveries)
    )
    with stopping_at(0):
        branches.ingest_branches(warehouse, files_df)
    first_run = to_multiset(
        branches.ingest_branches(warehouse, files_df).filter("status = 'loaded'")
    )
    assert warehouse.read(branches.BRANCH_TRANSACTIONS).count() == sum(
        row[3] for row in first_run
    )
    second_run = to_multiset(branches.ingest_branches(warehouse, fixed_files_df))
    assert first_run + second_run == to_multiset(
        simulate_sequential_load(fixed_deliveries)
    )

    snapshots = [to_multiset(warehouse.read(target_table)) for target_table in TABLES]
    assert branches.ingest_branches(warehouse, fixed_files_df).isEmpty()
    assert [
        to_multiset(warehouse.read(target_table)) for target_table in TABLES
    ] == snapshots


def test_reports_fault_for_each_corrupt_delivery(spark, tmp_path):
    deliveries = generate_random_deliveries(3)
    bad_amount_files = drop_files(
        DAY, [make_feed_line(0), "", make_feed_line(1, "1.5")]
    )
    files = build_landing_rows(deliveries) + [
        ("slip", name, True, content) for name, content in bad_amount_files.items()
    ]
    faults = branch_file_faults(
        spark, write_tables(tmp_path, {"landing_files": files})
    ).collect()
    corrupt_keys = {
        delivery[:2] for delivery in deliveries if delivery.fault == "damaged"
    }
    assert {(fault.folder, fault.file_dt) for fault in faults} == {
        *corrupt_keys,
        ("slip", DAY),
    }
    assert [f[3:] for f in faults if f.folder == "slip"] == [
        (4, "bad_amount", make_feed_line(1, "1.5"))
    ]


def test_zero_byte_file_fails_its_day_and_blocks_the_next(warehouse, tmp_path):
    folder = tmp_path / "branch 1%"
    folder.mkdir()
    empty_files = {f"transactions_{DAYS[1]:%d%m%Y}.txt": b""}
    for files in (*map(drop_files, DAYS[:3]), empty_files):
        for name, content in files.items():
            (folder / name).write_bytes(content)
    cli.main(["branches", "--warehouse", warehouse.root.location, str(folder)])
    notices_df = read_notices(warehouse, BRANCH_NOTICES).select("file_dt", "status")
    assert to_multiset(notices_df) == to_multiset(
        [(DAYS[1], "failed"), (DAYS[2], "blocked")]
    )


def test_screening_tracks_card_across_branch_and_central_transactions(spark, warehouse):
    def build_delivery(folder, day, seconds, city, blacklist=(), amount="1"):
        lines = [make_feed_line(second, amount) for second in seconds]
        files = drop_files(day, lines, blacklist, [("A", "POS", city)])
        return [(folder, name, True, content) for name, content in files.items()]

    files = [
        *build_delivery("north", DAY, [60, 2 * 86_400], "North"),
        *build_delivery("south", DAY, [3660, 7261], "South"),
        *build_delivery(
            "south", DAYS[2], [2 * 86_400 + 9000], "South", [(DAYS[2], "P1")]
        ),
        *build_delivery(
            "failed", DAY, [7260], "West", [(DAY, "P1")], amount="not a number"
        ),
    ]
    central_ledger = ledger(spark, [payment(0), payment(3 * 86_400 - 1)])
    with warehouse.load() as load:
        load.append(model.TRANSACTIONS, central_ledger.transactions)
        for dimension in model.DIMENSIONS:
            load.append(dimension.history, getattr(central_ledger, dimension.name))
    expected = [
        ("north", at(60), 3),
        ("south", at(3660), 3),
        ("south", at(2 * 86_400 + 9000), 1),
    ]
    for _ in range(2):
        branches.ingest_branches(warehouse, table(spark, "landing_files", files))
        branches.screen_branches(warehouse)
        findings_df = warehouse.read(branches.BRANCH_FINDINGS)
        assert to_multiset(
            findings_df.select("folder", "event_dt", "event_type")
        ) == to_multiset(expected)
