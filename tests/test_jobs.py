"""Test that warehouse jobs are idempotent and read or rewrite only the data they need."""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

import pytest

from nightledger import model
from nightledger.defaults import FILE_WATERMARK, RUN_TIME, SOURCE_WATERMARK
from nightledger.functions.clock import timestamp_literal
from nightledger.functions.versions import OPEN_END
from nightledger.operators.rows import distinct_days, create_small_df
from nightledger.plans import adoption, control, dimensions, migration, reports
from nightledger.sources.bank_data import BankData
from nightledger.storage.warehouse import SchemaDriftError, Snapshot, Warehouse
from tests.messy_bank import write_tables
from tests.support import DAY, at, to_multiset, ledger, payment, stopping_at, table

CLIENTS = model.CLIENTS
BRANCHES = model.Dimension("branches", key="branch_no", renames={"code": "branch_no"})
BRANCH_SOURCE_SCHEMA = (
    "code int, title string, create_dt timestamp_ntz, update_dt timestamp_ntz"
)
DAYS = [DAY + timedelta(n) for n in range(4)]


@pytest.fixture
def data(spark, messy_data):
    return BankData(spark, messy_data)


@pytest.fixture
def adopted(warehouse, data):
    with warehouse.load() as load:
        adoption.adopt_tables(load, data, SOURCE_WATERMARK, date(2024, 3, 28))
    return warehouse


def populate_warehouse(warehouse, source_ledger):
    with warehouse.load() as load:
        load.append(model.TRANSACTIONS, source_ledger.transactions)
        for dimension in model.DIMENSIONS:
            load.append(dimension.history, getattr(source_ledger, dimension.name))


def list_input_files(warehouse, stored_table, *days):
    return sorted(warehouse.read(stored_table, days).inputFiles())


def test_builds_scd2_history_for_any_source_table(spark, warehouse):
    rows = [(1, "North ", at(0), None), (2, "South", at(0), at(5))]
    initial_df = create_small_df(spark, rows, BRANCH_SOURCE_SCHEMA)
    updated_df = create_small_df(
        spark, [(1, "West", at(0), at(9))], BRANCH_SOURCE_SCHEMA
    )
    dimensions.initialize_history(warehouse, BRANCHES, initial_df)
    dimensions.initialize_history(warehouse, BRANCHES, initial_df)
    assert control.read_watermark(warehouse, "branches") == at(5)

    dimensions.merge_source(warehouse, BRANCHES, updated_df, at(20))
    history_df = warehouse.read(BRANCHES.history)
    assert history_df.columns[:2] == ["branch_no", "title"]
    assert to_multiset(history_df) == to_multiset(
        [
            (1, "North", at(0), at(8), "N"),
            (1, "West", at(9), OPEN_END, "N"),
            (2, "South", at(5), at(19), "N"),
            (2, "South", at(20), OPEN_END, "Y"),
        ]
    )
    dimensions.merge_source(warehouse, BRANCHES, updated_df, at(30))
    assert warehouse.read(BRANCHES.staged_changes).isEmpty()
    assert control.read_watermark(warehouse, "branches") == at(9)
    with pytest.raises(SchemaDriftError):
        dimensions.merge_source(warehouse, BRANCHES, updated_df.drop("title"), at(40))


def test_late_row_retracts_next_day_finding_without_rewriting_other_days(
    spark, warehouse
):
    probing_payments = [payment(86_300 + n, 50 - n, "REJECT") for n in range(3)] + [
        payment(86_400, 10)
    ]
    late_payment = payment(86_350, 99, loaded=DAYS[3])
    cross_city_payments = [payment(200_000), payment(200_001, terminal="B")]
    populate_warehouse(
        warehouse,
        ledger(spark, [*probing_payments, late_payment, *cross_city_payments]),
    )
    with warehouse.load() as load:
        control.queue_reports(load, DAYS)
        reports.write_findings(load, DAYS, as_delivered=True)
    unaffected_files = list_input_files(warehouse, model.FINDINGS, DAYS[2])

    assert reports.outdated_days(warehouse) == DAYS[:2]
    changes_df = reports.rebuild_outdated_days(warehouse)
    assert to_multiset(
        changes_df.select("event_dt", "rows_before", "rows_after")
    ) == to_multiset([(at(86_400), 1, 0)])
    assert list_input_files(warehouse, model.FINDINGS, *DAYS) == unaffected_files != []
    assert reports.outdated_days(warehouse) == []
    assert reports.rebuild_outdated_days(warehouse).isEmpty()


def test_completed_reports_are_not_rebuilt(adopted, data):
    *earlier_days, last_day = distinct_days(data.transactions(), "load_dt")
    files_per_run = []
    for days in (earlier_days, [last_day], []):
        with adopted.load() as load:
            control.queue_reports(load, days)
        assert reports.report_pending_days(adopted) == days
        files_per_run.append(
            list_input_files(adopted, model.FRAUD_REPORT, *earlier_days)
        )
    assert files_per_run[0] == files_per_run[1] == files_per_run[2] != []


def test_report_prunes_adopted_facts_to_report_day_and_previous_day(
    spark, adopted, data
):
    files = reports.read_ledger(adopted, [date(2024, 3, 15)]).transactions.inputFiles()
    expected_df = data.transactions().filter(
        "date(trans_date) IN ('2024-03-14', '2024-03-15')"
    )
    assert spark.read.parquet(*files).count() == expected_df.count()
    assert 0 < expected_df.count() < data.transactions().count() / 3


def test_late_row_detection_reads_only_days_with_new_facts(
    spark, warehouse, monkeypatch
):
    source_ledger = ledger(spark, [payment(n * 86_400) for n in range(3)])
    with warehouse.load() as load:
        copy_transactions = partial(
            load.append, model.TRANSACTIONS, source_ledger.transactions
        )
        reports.write_findings_during_copy(load, source_ledger, copy_transactions)
        late_df = table(spark, "card_transactions", [payment(5, loaded=DAYS[3])])
        load.append(model.TRANSACTIONS, late_df)
    days_read, original_read = [], Snapshot.read
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda *args: days_read.append(args[2]) or original_read(*args),
    )
    assert reports.outdated_days(warehouse) == [DAY] and days_read == [[DAY]]


def test_migration_copies_all_rows_exactly_once(spark, warehouse, data):
    migrate = partial(
        migration.migrate_warehouse, warehouse, data, SOURCE_WATERMARK, FILE_WATERMARK
    )
    with stopping_at(0):
        migrate()
    assert to_multiset(migrate()) == to_multiset(migrate())
    reopened = Warehouse(spark, warehouse.root.location)
    assert to_multiset(reopened.read(model.TRANSACTIONS)) == to_multiset(
        data.transactions()
    )
    for dimension in model.DIMENSIONS:
        history_df = reopened.read(dimension.history)
        assert to_multiset(history_df) == to_multiset(data.history(dimension))
        assert all(warehouse.root.location in file for file in history_df.inputFiles())


def test_migration_commits_nothing_when_rows_are_lost(
    spark, warehouse, data, monkeypatch
):
    def store_with_row_loss(load, history_table, versions_df):
        dimensions.store_versions(load, history_table, versions_df.distinct())

    monkeypatch.setattr(migration, "store_versions", store_with_row_loss)
    with pytest.raises(migration.ControlTotalsMismatchError):
        migration.migrate_warehouse(warehouse, data, SOURCE_WATERMARK, FILE_WATERMARK)
    reopened = Warehouse(spark, warehouse.root.location)
    assert not reopened.has(model.TRANSACTIONS) and not reopened.control(
        control.LOAD_WATERMARKS
    )


@pytest.mark.parametrize("fault", ["a day is lost", "a day is added"])
def test_migration_fails_when_source_and_target_days_differ(
    warehouse, data, monkeypatch, fault
):
    def store_with_fault(load, history_table, versions_df):
        extra_df = versions_df.limit(1).withColumn(
            "effective_from", timestamp_literal(date(1999, 1, 1))
        )
        faulty_df = (
            versions_df.limit(0)
            if fault == "a day is lost"
            else versions_df.union(extra_df)
        )
        dimensions.store_versions(load, history_table, faulty_df)

    monkeypatch.setattr(migration, "store_versions", store_with_fault)
    with pytest.raises(migration.ControlTotalsMismatchError):
        migration.migrate_warehouse(warehouse, data, SOURCE_WATERMARK, FILE_WATERMARK)


def test_migration_scans_source_facts_four_times_and_blacklist_twice(
    warehouse, data, monkeypatch
):
    def with_scan_counter(df):
        rows_scanned = df.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_scanned.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_scanned

    source_ledger = data.ledger(FILE_WATERMARK)
    transactions_df, fact_rows_read = with_scan_counter(source_ledger.transactions)
    blacklist_df, blacklist_rows_read = with_scan_counter(source_ledger.blacklist)
    instrumented_ledger = replace(
        source_ledger, transactions=transactions_df, blacklist=blacklist_df
    )
    monkeypatch.setattr(BankData, "ledger", lambda *_: instrumented_ledger)
    migration.migrate_warehouse(warehouse, data, SOURCE_WATERMARK, FILE_WATERMARK)
    assert fact_rows_read.value == 4 * source_ledger.transactions.count()
    assert blacklist_rows_read.value == 2 * source_ledger.blacklist.count() > 0


@pytest.mark.parametrize(
    ("payments", "delivered"),
    [
        ([], []),
        ([payment(None, card=None, loaded=DAYS[1])], [DAYS[1]]),
        (
            [*(payment(0, loaded=day) for day in DAYS), (*payment(5)[:-2], None, None)],
            DAYS,
        ),
    ],
    ids=["no rows", "an undated row", "a repeated id and a null delivery day"],
)
def test_migration_records_every_delivery_day(
    spark, warehouse, tmp_path, payments, delivered
):
    data = BankData(spark, write_tables(tmp_path, {"card_transactions": payments}))
    totals_df = migration.migrate_warehouse(
        warehouse, data, SOURCE_WATERMARK, FILE_WATERMARK
    )
    assert sum(row.row_count for row in totals_df.collect()) == len(payments)
    deliveries_seen = warehouse.control(reports.DELIVERIES_SEEN)
    assert deliveries_seen == {str(day): str(delivered[-1]) for day in delivered}
