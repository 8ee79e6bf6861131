"""Tests for atomic warehouse loads and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from nightledger.concurrency import run_in_parallel
from nightledger.operators.rows import create_small_df
from nightledger.plans import control
from nightledger.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from nightledger.storage.warehouse import SchemaDriftError, Table, Warehouse
from tests.support import at, to_multiset

NOTES = Table("notes", "dated date, note string", by_day="dated")
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)
ROWS = [(FIRST, "a"), (SECOND, "b"), (None, "c")]


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root.location)


@pytest.fixture
def notes(spark):
    return create_small_df(spark, ROWS, NOTES.columns)


def test_failed_load_commits_neither_rows_nor_watermarks(warehouse, notes):
    with pytest.raises(InterruptedError), warehouse.load() as load:
        load.append(NOTES, notes)
        control.advance_watermark(load, "notes", at(0))
        assert to_multiset(load.read(NOTES)) == to_multiset(ROWS)
        raise InterruptedError
    for state in (warehouse, reopen_warehouse(warehouse)):
        assert state.read(NOTES).isEmpty()
        assert control.read_watermark(state, "notes") is None


def test_day_partitions_are_read_and_replaced_independently(warehouse, notes):
    with warehouse.load() as load:
        load.append(NOTES, notes)
    snapshot_df = warehouse.read(NOTES)
    (second_day_file,) = warehouse.read(NOTES, [SECOND]).inputFiles()
    with warehouse.load() as load:
        load.replace(NOTES, notes.limit(0), [FIRST, None])
    assert reopen_warehouse(warehouse).read(NOTES).inputFiles() == [second_day_file]
    assert to_multiset(snapshot_df) == to_multiset(ROWS)


@pytest.mark.parametrize("stored", [NOTES, Table("undivided", NOTES.columns)])
def test_small_appends_are_compacted(warehouse, notes, monkeypatch, stored):
    monkeypatch.setattr("nightledger.storage.warehouse.MAX_PIECES", 2)
    first_day_df = notes.filter("note = 'a'").coalesce(1)
    with warehouse.load() as load:
        load.append(stored, notes.coalesce(1))
        for _ in range(2):
            assert to_multiset(
                load.append(stored, first_day_df).read(stored)
            ) == to_multiset(ROWS[:1])
    assert to_multiset(warehouse.read(stored)) == to_multiset(ROWS + ROWS[:1] * 2)
    files = warehouse.read(stored, [FIRST] if stored.by_day else None).inputFiles()
    assert len({Path(file).parent for file in files}) == 1


def test_compacted_files_are_not_rewritten(warehouse, notes, monkeypatch):
    monkeypatch.setattr("nightledger.storage.warehouse.MAX_PIECES", 2)
    table = Table("undivided", NOTES.columns)
    files = []
    with warehouse.load() as load:
        for _ in range(6):
            load.append(table, notes)
            files.append(set(load.read(table).inputFiles()))
    assert files[2] < files[5] and to_multiset(warehouse.read(table)) == to_multiset(
        ROWS * 6
    )


def test_append_rejects_schema_drift(warehouse, notes):
    derived_table = Table("derived")
    with warehouse.load() as load:
        load.append(derived_table, notes)
        load.append(derived_table, notes.select("note", "dated"))
        for drifted_df in (notes.drop("note"), notes.selectExpr("dated", "1 AS note")):
            with pytest.raises(SchemaDriftError):
                load.append(derived_table, drifted_df)
    assert to_multiset(warehouse.read(derived_table)) == to_multiset(ROWS * 2)


def test_attached_data_is_filtered_by_day_and_never_modified(
    warehouse, notes, tmp_path
):
    external_dir = tmp_path / "outside"
    notes.write.parquet(str(external_dir))
    files = sorted(external_dir.iterdir())
    with warehouse.load() as load:
        load.attach(NOTES, str(external_dir), NOTES.columns)
        load.append(NOTES, notes)
        assert to_multiset(load.read(NOTES, [SECOND, None])) == to_multiset(
            ROWS[1:] * 2
        )
        with pytest.raises(ValueError, match="replaced whole"):
            load.replace(NOTES, notes, [FIRST])
        load.replace(NOTES, notes.limit(0))
    assert sorted(external_dir.iterdir()) == files


def test_superseded_folders_are_listed_and_left_in_place(warehouse, notes):
    for _ in range(3):
        with warehouse.load() as load:
            load.replace(NOTES, notes)
    assert [Path(folder).is_dir() for folder in warehouse.unused_folders()] == [
        True,
        True,
    ]


def test_concurrent_writer_cannot_overwrite_committed_load(warehouse, notes):
    stale_warehouse = reopen_warehouse(warehouse)
    with pytest.raises(
        RuntimeError, match="another load"
    ), warehouse.load() as outer_load:
        outer_load.append(NOTES, notes)
        with warehouse.load() as inner_load:
            inner_load.append(NOTES, notes)
    with pytest.raises(FileExistsError), stale_warehouse.load() as load:
        load.create(NOTES)
    assert to_multiset(reopen_warehouse(warehouse).read(NOTES)) == to_multiset(ROWS)


def test_watermark_persists_and_never_decreases(warehouse):
    for watermark in (at(5), at(1), None):
        with reopen_warehouse(warehouse).load() as load:
            control.advance_watermark(load, "notes", watermark)
        assert control.read_watermark(reopen_warehouse(warehouse), "notes") == at(5)


def test_scratch_tables_use_shared_checkpoint_dir(spark, notes):
    materialized_df = materialize(notes)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert to_multiset(materialized_df) == to_multiset(ROWS)


def test_scratch_scope_deletes_only_its_own_files(spark, notes):
    def is_on_disk(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    unscoped_df = materialize(notes)
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(notes),
            *run_in_parallel(spark, [lambda: materialize(notes)]),
        ]
        assert all(map(is_on_disk, scoped_dfs))
    assert not any(map(is_on_disk, scoped_dfs))
    assert is_on_disk(unscoped_df) and is_on_disk(materialize(notes))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "any")
