"""Test SCD2 merges with arbitrary column names and timestamp types, and which files they rewrite."""

import pytest
from pyspark.sql import functions as F

from nightledger.functions.versions import OPEN_END
from nightledger.model import Dimension
from nightledger.operators.rows import create_small_df
from nightledger.plans import control, dimensions
from tests.support import at, to_multiset

LOANS = Dimension("loans", key="id")
SECONDS_PER_DAY = 86_400


def loans(spark, *rows, stamp_type="timestamp_ntz"):
    timestamped_rows = [(key, value, at(seconds), None) for key, value, seconds in rows]
    schema = "id int, value string, create_dt timestamp_ntz, update_dt timestamp_ntz"
    timestamp_cols = {
        name: F.col(name).cast(stamp_type) for name in ("create_dt", "update_dt")
    }
    return create_small_df(spark, timestamped_rows, schema).withColumns(timestamp_cols)


@pytest.mark.parametrize(
    ("key", "stamp_type"),
    [("номер", "timestamp"), ("loan no", "date"), ("a.`b", "timestamp_ntz")],
)
def test_initial_load_and_merge_support_arbitrary_column_names_and_timestamp_types(
    spark, warehouse, key, stamp_type
):
    conflicting_cols = (
        "times",
        "is_change",
        "merged_at",
        "a0",
        "state",
        "final",
        "deleted_flg",
    )

    def build_source(*rows):
        df = loans(spark, *rows, stamp_type=stamp_type)
        renamed_df = df.withColumnsRenamed({"id": "old key", "value": "start_dt"})
        return renamed_df.withColumns({name: F.lit(name) for name in conflicting_cols})

    dimension = Dimension("loans", key, renames={"old key": key})
    dimensions.initialize_history(
        warehouse, dimension, build_source((1, "a ", 0), (2, "b", 0), (None, "", 0))
    )
    dimensions.merge_source(
        warehouse,
        dimension,
        build_source((1, "c", SECONDS_PER_DAY)),
        at(2 * SECONDS_PER_DAY),
    )
    assert dimensions.repair_history(warehouse, dimension).isEmpty()
    history_df = warehouse.read(dimension.history)
    assert history_df.columns[:-3] == [
        key,
        "start_dt",
        *conflicting_cols[:-1],
        "deleted_flg_",
    ]
    assert to_multiset(history_df) == to_multiset(
        [
            (1, "a", *conflicting_cols, at(0), at(SECONDS_PER_DAY - 1), "N"),
            (1, "c", *conflicting_cols, at(SECONDS_PER_DAY), OPEN_END, "N"),
            (2, "b", *conflicting_cols, at(0), at(2 * SECONDS_PER_DAY - 1), "N"),
            (2, "b", *conflicting_cols, at(2 * SECONDS_PER_DAY), OPEN_END, "Y"),
        ]
    )
    assert control.read_watermark(warehouse, "loans") == at(SECONDS_PER_DAY)


def test_fractional_timestamps_are_rounded_to_whole_seconds(spark, warehouse):
    for value, seconds in (("a", -0.5), ("b", 10.4), ("c", 20.5)):
        dimensions.merge_source(
            warehouse, LOANS, loans(spark, (1, value, seconds)), at(seconds)
        )
    intervals = [("a", at(0), at(9)), ("b", at(10), at(20)), ("c", at(21), OPEN_END)]
    assert to_multiset(warehouse.read(LOANS.history)) == to_multiset(
        (1, *version, "N") for version in intervals
    )
    assert control.read_watermark(warehouse, "loans") == at(21)


def test_watermark_does_not_skip_updates_made_during_extraction(
    spark, warehouse, monkeypatch
):
    before_df = loans(spark, (1, "old", 0), (2, "old", 10))
    # Key 1 is updated after its range is read. Key 2 is updated later, but before its range is read.
    staged_df = loans(spark, (1, "old", 0), (2, "new", 30))
    after_df = loans(spark, (1, "new", 10), (2, "new", 30))
    snapshots = iter([before_df, after_df])
    original_measure = dimensions.measure_changes
    with monkeypatch.context() as patch:
        patch.setattr(
            dimensions,
            "measure_changes",
            lambda _, watermark: original_measure(next(snapshots), watermark),
        )
        dimensions.merge_source(warehouse, LOANS, staged_df, at(40))
    assert control.read_watermark(warehouse, "loans") == at(9)
    dimensions.merge_source(warehouse, LOANS, after_df, at(50))
    current_df = warehouse.read(LOANS.history).filter(
        f"effective_to = TIMESTAMP_NTZ '{OPEN_END}'"
    )
    assert to_multiset(current_df.select("id", "value")) == to_multiset(
        [(1, "new"), (2, "new")]
    )


def test_closed_versions_are_not_rewritten_and_noop_merge_writes_nothing(
    spark, warehouse
):
    def merge_and_get_paths(value, seconds, run_seconds):
        dimensions.merge_source(
            warehouse, LOANS, loans(spark, (1, value, seconds)), at(run_seconds)
        )
        return dict(
            warehouse.read(LOANS.history)
            .select("value", "_metadata.file_path")
            .collect()
        )

    merge_and_get_paths("a", 0, 1)
    second_paths = merge_and_get_paths("b", 10, 11)
    third_paths = merge_and_get_paths("c", 20, 21)
    assert (
        third_paths["a"] == second_paths["a"] and third_paths["b"] != second_paths["b"]
    )
    assert [row.value for row in warehouse.read_unsettled(LOANS.history).collect()] == [
        "c"
    ]
    assert merge_and_get_paths("c", 20, 31) == third_paths
    dimensions.merge_source(warehouse, LOANS, loans(spark), at(41))
    assert [
        row.deleted_flg for row in warehouse.read_unsettled(LOANS.history).collect()
    ] == ["Y"]
