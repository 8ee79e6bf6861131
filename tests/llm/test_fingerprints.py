"""Tests for paragraph fingerprints, using Python set differences as the reference."""

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nightledger.llm.fingerprints import fingerprint, diff_fingerprints, diff_paragraphs
from nightledger.operators.rows import create_small_df
from tests.llm.support import (
    preserves_conflicting_columns,
    generate_random_text,
    with_conflicting_columns,
)


def versions(spark, pairs):
    return with_conflicting_columns(
        create_small_df(spark, pairs, "old string, new string")
    )


def compute_digests(text):
    unsigned = (
        xxh64_intdigest(line.encode(), 42) for line in (text or "").split("\n") if line
    )
    return {digest - 2**64 * (digest >= 2**63) for digest in unsigned}


def generate_revision_pair(num_paragraphs, num_changed):
    rng = random.Random(num_paragraphs)
    lines = [generate_random_text(rng, 8) for _ in range(num_paragraphs + num_changed)]
    return "\n".join(lines[:num_paragraphs]), "\n".join(lines[num_changed:])


def test_diff_returns_exactly_the_changed_paragraphs(spark):
    pairs = [
        generate_revision_pair(size, num_changed)
        for size in range(1, 40)
        for num_changed in (0, 1, 6, size)
    ]
    pairs += [
        generate_revision_pair(50_000, 2),
        generate_revision_pair(3000, 3000),
        ("a\n\na\né", "é\na"),
        ("a", None),
    ]
    pairs += [(None, ""), ("\n", "b"), ("\n", "b")]
    actual = (
        versions(spark, pairs)
        .withColumn("changes", diff_paragraphs("old", "new"))
        .collect()
    )
    assert len(actual) == len(pairs) and preserves_conflicting_columns(actual)
    for row in actual:
        old = compute_digests(row.old)
        new = compute_digests(row.new)
        jaccard = len(old & new) / len(old | new) if old | new else 1
        assert row.changes[:3] == (jaccard, sorted(old - new), sorted(new - old))


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    df = versions(
        spark, [generate_revision_pair(50_000, 2), generate_revision_pair(200, 200)]
    )
    small_diff_cells, large_diff_cells = (
        row[0] for row in df.select(diff_paragraphs("old", "new").cells).collect()
    )
    assert small_diff_cells == 24 and 400 < large_diff_cells <= 1536


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    df = versions(
        spark,
        [
            generate_revision_pair(500, 2),
            generate_revision_pair(9, 0),
            (None, ""),
            generate_revision_pair(500, 100),
        ],
    )
    actual = df.select(
        diff_fingerprints(fingerprint("old"), fingerprint("new")).alias("stored"),
        diff_paragraphs("old", "new").alias("full"),
        (fingerprint("old") == fingerprint("new")).alias("equal"),
        diff_fingerprints("old", "new").alias("malformed"),
    ).collect()
    assert [row.stored for row in actual] == [*(row.full for row in actual[:3]), None]
    assert [row.equal for row in actual] == [False, True, True, False]
    assert not any(row.malformed for row in actual)


def test_paragraph_digests_match_spark_xxhash64(spark):
    df = versions(spark, [("same", "same\nnew é")])
    added, expected = df.select(
        diff_paragraphs("old", "new").added, F.xxhash64(F.lit("new é"))
    ).first()
    assert added == [expected]


def test_fingerprint_handles_empty_input_and_rejects_invalid_cell_count(spark):
    assert versions(spark, []).select(fingerprint("old")).collect() == []
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint("old", cells=10)
