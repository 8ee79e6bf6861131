"""Check word-level passage and byte-level substring deduplication against brute force."""

import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm import queries, recompression, suffixes
from nightledger.llm.arrays import mix
from nightledger.llm.recompression import remove_repeated_passages
from nightledger.llm.suffixes import (
    deduplicate_substrings,
    find_duplicate_suffixes,
    remove_earlier_strings,
)
from nightledger.llm.windows import Windows, merge_ranges, iter_windows
from tests.llm.support import (
    documents,
    preserves_conflicting_columns,
    generate_overlapping_docs,
    generate_random_text,
    with_conflicting_columns,
    reference_remove_earlier_strings,
    reference_remove_repeated_passages,
)

PASSAGE = generate_random_text(random.Random(0), 40)
OPERATORS = [remove_repeated_passages, remove_earlier_strings]


def assert_passages_removed(spark, rows, width):
    result = remove_repeated_passages(documents(spark, rows), width).collect()
    assert {
        row.doc_id: (row.n_words, row.n_removed, row.text or "") for row in result
    } == {
        doc_id: (n_words, n_words - len(kept_words), " ".join(kept_words))
        for doc_id, (n_words, kept_words) in reference_remove_repeated_passages(
            rows, width
        ).items()
    }
    assert any(row.n_removed for row in result)


def assert_strings_removed(spark, rows, width):
    result = remove_earlier_strings(documents(spark, rows), width).collect()
    actual = {
        row.doc_id: (row.kept_bytes, list(map(tuple, row.removed_spans)))
        for row in result
    }
    assert actual == reference_remove_earlier_strings(rows, width)
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in result)
    assert any(row.n_removed for row in result)


@pytest.mark.parametrize("width", [1, 4, 35])
def test_passage_removal_matches_brute_force(spark, width):
    assert_passages_removed(spark, generate_overlapping_docs(width), width)


@pytest.mark.parametrize("width", [1, 9, 50])
def test_substring_removal_matches_brute_force(spark, width):
    assert_strings_removed(spark, generate_overlapping_docs(width), width)


def test_multi_stage_shuffle_preserves_results(large_spark):
    assert_passages_removed(large_spark, generate_overlapping_docs(2), 35)
    assert_strings_removed(large_spark, generate_overlapping_docs(3), 50)


def test_redistributing_skewed_anchors_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_SPOTTED_IN_ONE_OF", 2)
    monkeypatch.setattr(suffixes, "_CROWD", 4)
    assert_strings_removed(spark, generate_overlapping_docs(5), 50)


def test_long_texts_are_not_truncated(spark):
    long_text = generate_random_text(random.Random(1), 150_000)
    rows = [
        (1, f"{long_text} {PASSAGE}"),
        (2, f"{'a ' * 140_000}{PASSAGE}"),
        (3, long_text[5000:400_000]),
    ]
    assert_passages_removed(spark, rows, 35)
    assert_strings_removed(spark, rows, 50)


def test_periodic_runs_of_any_length_match_brute_force(large_spark):
    rng = random.Random(4)

    def make_run():
        return rng.choice(["=", "-+", "abc", "é"]) * rng.randrange(1500)

    rows = [
        (
            doc_id,
            f"{make_run()} {make_run()} {generate_random_text(rng, 9)} {make_run()}",
        )
        for doc_id in range(40)
    ]
    rows += [(40, PASSAGE[:70]), (41, f"{PASSAGE} " * 30)]
    assert_strings_removed(large_spark, rows, 50)


@pytest.mark.parametrize("giant_id", [1, 3])
def test_long_single_character_run_is_sorted_in_bounded_memory(giant_id):
    sizes = {2: 60, giant_id: 10_000_000}
    batch = pa.record_batch(
        {"doc": list(sizes), "text": ["=" * size for size in sizes.values()]}
    )
    records = pa.concat_tables(
        pa.table(suffixes._build_text_records(windows, pd.Index([], np.uint64)))
        for windows in iter_windows(batch, suffixes._tokenise_bytes, 50)
    )
    tracemalloc.start()
    try:
        duplicate_windows = suffixes._find_duplicate_windows(records, 50)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    full_span = {"doc": max(sizes), "start": 0, "length": sizes[max(sizes)]}
    assert merge_ranges(duplicate_windows, reach=49).to_pylist() == [full_span]
    assert peak_bytes < sizes[giant_id]


def test_keeps_repeats_just_below_length_threshold(spark):
    words = PASSAGE.split()
    rows = [(1, PASSAGE), (2, " ".join(words[:34])), (3, " ".join(words[5:]))]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {1: 35, 2: 0, 3: 35}
    rows = [(1, PASSAGE * 2), (2, PASSAGE[:49]), (3, PASSAGE[:50])]
    result_df = remove_earlier_strings(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert dict(result_df.collect()) == {1: 0, 2: 0, 3: 50}


def test_drops_partial_utf8_characters_from_text(spark):
    # The letters before the passage share their last UTF-8 byte; those after it share their first.
    rows = [(1, f"é{PASSAGE}é"), (2, f"<ĩ{PASSAGE}è>")]
    row = remove_earlier_strings(documents(spark, rows)).where("doc_id = 2").first()
    assert (row.text, row.kept_bytes) == ("<>", b"<\xc4\xa8>")


def test_deduplication_drops_only_fully_duplicated_documents(spark):
    unique_suffix = "x" * len(PASSAGE)
    rows = [
        (1, PASSAGE),
        (2, PASSAGE),
        (3, PASSAGE + unique_suffix),
        (4, ""),
        (5, None),
    ]
    deduped_df = deduplicate_substrings(documents(spark, rows))
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert dict(deduped_df.collect()) == {1: PASSAGE, 3: unique_suffix, 4: "", 5: None}


@pytest.mark.parametrize("remove", OPERATORS)
def test_counts_duplicate_rows_once_and_preserves_null_or_ambiguous_id_rows(
    spark, remove
):
    other_text = generate_random_text(random.Random(2), 40)
    unchanged_rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (None, PASSAGE),
        (2, PASSAGE),
        (2, "b"),
        (3, None),
    ]
    docs = documents(
        spark, [*unchanged_rows, (4, other_text), (5, other_text), (5, other_text)]
    )
    result = remove(with_conflicting_columns(docs)).where("NOT doc_id <=> 4").collect()
    actual = sorted(((row.doc_id, row.text) for row in result), key=str)
    assert actual == sorted([*unchanged_rows, (5, ""), (5, "")], key=str)
    assert preserves_conflicting_columns(result)


@pytest.mark.parametrize("remove", OPERATORS)
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=12, max_size=80), st.integers(1, 11)
)
def test_radix_sort_finds_windows_seen_in_earlier_documents(values, depth):
    starts = np.arange(len(values) - depth + 1)
    doc_ids = starts // 5
    windows = [values[pos : pos + depth] for pos in starts]
    expected = [pos for pos in starts if windows[pos] in windows[: pos - pos % 5]]
    assert (
        sorted(
            find_duplicate_suffixes(np.array(values, np.uint8), starts, doc_ids, depth)
        )
        == expected
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(0, 2), min_size=20, max_size=60),
    st.integers(1, 20),
    st.randoms(),
)
def test_equal_windows_get_equal_symbols_regardless_of_context(passage, width, rng):
    words = [*passage, *rng.choices(range(3), k=9), *passage[3:], 1, *passage]
    n_windows = len(words) - width + 1
    windows = Windows(mix(np.array(words)), width, *np.array([[0], [0], [n_windows]]))
    contents = [tuple(words[pos : pos + width]) for pos in range(n_windows)]
    anchors = recompression._select_anchor_symbols(windows)
    symbols = np.repeat(anchors["route"], anchors["length"])
    hashes = recompression._hash_windows(windows)["name"]
    assert (
        len(set(zip(contents, symbols, hashes)))
        == len(set(contents))
        == len(set(hashes))
    )


def test_passage_removal_query_matches_brute_force(spark, medium_data, sample_texts):
    assert set(queries.repeated_passage_removal(spark, medium_data).collect()) == {
        (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, kept_words) in reference_remove_repeated_passages(
            sample_texts, 35
        ).items()
    }


def test_substring_removal_query_matches_brute_force(spark, medium_data, sample_texts):
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in sample_texts}
    assert set(queries.earlier_string_removal(spark, medium_data).collect()) == {
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (kept_bytes, spans) in reference_remove_earlier_strings(
            sample_texts, 50
        ).items()
    }
