"""Tests that corpus-wide operators return the same rows when shuffle output is lost mid-run."""

import pytest

from nightledger.llm.near_duplicates import near_duplicate_groups
from nightledger.llm.recompression import remove_repeated_passages
from nightledger.llm.suffixes import remove_earlier_strings
from tests.llm.support import (
    documents,
    generate_overlapping_docs,
    reference_near_duplicate_components,
    reference_remove_earlier_strings,
    reference_remove_repeated_passages,
)
from tests.test_lost_executors import losing_executors

ROWS = generate_overlapping_docs(8)


def removed_words(rows):
    results = reference_remove_repeated_passages(rows, 35)
    return {doc_id: count - len(words) for doc_id, (count, words) in results.items()}


def kept_bytes(rows):
    return {
        doc_id: retained
        for doc_id, (retained, _) in reference_remove_earlier_strings(rows, 50).items()
    }


def components(rows):
    return {
        doc_id: component_id
        for doc_id, (_, component_id) in reference_near_duplicate_components(
            rows
        ).items()
    }


@pytest.mark.parametrize(
    ("operator", "column", "brute_force"),
    [
        (remove_repeated_passages, "n_removed", removed_words),
        (remove_earlier_strings, "kept_bytes", kept_bytes),
        (near_duplicate_groups, "component_id", components),
    ],
)
def test_operators_recover_from_lost_shuffle_output(
    hot_spark, operator, column, brute_force
):
    with losing_executors(hot_spark) as affected_jobs:
        actual = operator(documents(hot_spark, ROWS)).select("doc_id", column).collect()
    assert affected_jobs and dict(actual) == brute_force(ROWS)
