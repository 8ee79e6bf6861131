"""Tests for merging changes and snapshots into SCD Type 2 history."""

import random
from datetime import datetime, time, timedelta

import pytest

from nightledger.functions.versions import OPEN_END
from nightledger.history.states import get_live_versions_as_of
from nightledger.history.upkeep import find_timeline_violations
from nightledger.model import VERSION_SCHEMA
from nightledger.operators import scd
from nightledger.operators.rows import create_small_df
from tests.support import ALWAYS_VALID, DAY, LONG_AGO, at, to_multiset

HISTORY_SCHEMA = f"id string, value string, {VERSION_SCHEMA}"
SNAPSHOT_SCHEMA = "id string, value string, snapshot_dt date"
DAYS = [DAY + timedelta(n) for n in (0, 1, 2, 5)]


def midnight(day):
    return datetime.combine(day, time.min)


def merged(spark, history, changes, source_keys):
    return to_multiset(
        scd.merge_changes(
            create_small_df(spark, history, HISTORY_SCHEMA),
            create_small_df(
                spark, changes, "id string, value string, start_dt timestamp_ntz"
            ),
            create_small_df(spark, [(key,) for key in source_keys], "id string"),
            ["id"],
            run_time=at(100),
        )
    )


def test_update_to_null_closes_previous_version_one_second_earlier(spark):
    result = merged(
        spark, [("k", "old", *ALWAYS_VALID)], [("k", None, at(10))] * 2, ["k"]
    )
    assert result == to_multiset(
        [("k", "old", LONG_AGO, at(9), "N"), ("k", None, at(10), OPEN_END, "N")]
    )


def test_timestamp_only_change_adds_no_version(spark):
    history = [("k", None, *ALWAYS_VALID)]
    assert merged(spark, history, [("k", None, at(10))], ["k"]) == to_multiset(history)


def test_deleted_key_gets_one_tombstone_and_null_key_is_unchanged(spark):
    null_key_row = (None, "v", *ALWAYS_VALID)
    expected = [
        ("k", "v", LONG_AGO, at(99), "N"),
        ("k", "v", at(100), OPEN_END, "Y"),
        null_key_row,
    ]
    assert merged(
        spark, [("k", "v", *ALWAYS_VALID), null_key_row], [], []
    ) == to_multiset(expected)
    assert merged(spark, expected, [], []) == to_multiset(expected)


def test_tied_start_times_share_end_time_and_null_starts_stay_open(either_spark):
    history = [
        ("k", "a", *ALWAYS_VALID),
        ("k", "b", *ALWAYS_VALID),
        ("k", "c", None, OPEN_END, "N"),
    ]
    result = merged(
        either_spark, history, [("k", "d", at(5)), ("k", "e", at(8))], ["k"]
    )
    end_times = {value: end for _, value, _, end, _ in result}
    assert end_times == {
        "a": at(4),
        "b": at(4),
        "c": OPEN_END,
        "d": at(7),
        "e": OPEN_END,
    }


def test_deleted_and_reinserted_key_has_three_versions(spark):
    snapshots = create_small_df(
        spark, [("k", "v", DAYS[0]), ("k", "v", DAYS[3])], SNAPSHOT_SCHEMA
    )
    history = scd.merge_daily_snapshots(
        create_small_df(spark, [], HISTORY_SCHEMA), snapshots, ["id"], DAYS
    )
    expected = [
        (midnight(DAYS[0]), "N"),
        (midnight(DAYS[1]), "Y"),
        (midnight(DAYS[3]), "N"),
    ]
    assert to_multiset(history.select("effective_from", "deleted_flg")) == to_multiset(
        expected
    )


def test_history_is_contiguous_and_reproduces_each_clean_snapshot(spark):
    rng = random.Random(1)
    rows = [
        (str(key), rng.choice(["a", "b", None]), day)
        for day in DAYS
        for key in rng.sample(range(60), 40)
    ]
    history = scd.merge_daily_snapshots(
        create_small_df(spark, [], HISTORY_SCHEMA),
        create_small_df(spark, rows, SNAPSHOT_SCHEMA),
        ["id"],
        DAYS,
    )
    assert find_timeline_violations(history, ["id"]).isEmpty()
    for day in DAYS:
        snapshot = [row[:2] for row in rows if row[2] == day]
        assert to_multiset(
            get_live_versions_as_of(history, midnight(day)).select("id", "value")
        ) == to_multiset(snapshot)


@pytest.mark.parametrize("seed", [1, 2])
def test_multi_day_merge_matches_incremental_merges(spark, hot_spark, seed):
    rng = random.Random(seed)

    def generate_record():
        return str(rng.randrange(80)), rng.choice(["a", "b", None])

    start_times = [None, LONG_AGO, at(-5), *map(midnight, DAYS)]
    history_rows = [
        (*generate_record(), rng.choice(start_times), OPEN_END, rng.choice("NNY"))
        for _ in range(120)
    ]
    snapshots = create_small_df(
        spark,
        [(*generate_record(), rng.choice(DAYS)) for _ in range(500)],
        SNAPSHOT_SCHEMA,
    )

    history = create_small_df(spark, history_rows, HISTORY_SCHEMA)
    multi_day_history = scd.merge_daily_snapshots(history, snapshots, ["id"], DAYS)
    for day in DAYS:
        history = create_small_df(hot_spark, history_rows, HISTORY_SCHEMA)
        snapshot = snapshots.filter(f"snapshot_dt = '{day}'")
        history_rows = scd.merge_snapshot(
            history, snapshot, ["id"], midnight(day)
        ).collect()
    assert to_multiset(multi_day_history) == to_multiset(history_rows)
