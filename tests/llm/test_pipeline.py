"""Check each corpus pipeline stage against a reference result computed from that stage's input."""

from collections import Counter

import pytest

import corpus_pipeline
from nightledger.llm.queries import read_table
from nightledger.operators.rows import create_small_df
from nightledger.storage.scratch import materialize
from tests.llm.support import (
    preserves_conflicting_columns,
    reference_near_duplicate_components,
    with_conflicting_columns,
    reference_remove_earlier_strings,
    split_words,
)


@pytest.fixture(scope="module")
def stages(spark, small_data):
    """Return the input rows, with duplicates and nulls added, followed by each stage's output."""
    docs = read_table(spark, small_data, "documents")
    null_rows = [
        (None, "Of the words in it.", None, None, None),
        (-1, None, None, None, None),
    ]
    docs = docs.union(docs.filter("doc_id < 5")).union(
        create_small_df(spark, null_rows, docs.schema)
    )
    stage_dfs = [with_conflicting_columns(docs)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_data)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def get_docs_with_ids(rows):
    return {(row.doc_id, row.text) for row in rows if row.doc_id is not None}


def test_quality_filter_agrees_with_labels(spark, small_data, stages):
    retained_ids = {row.doc_id for row in stages[1]}
    labels = read_table(spark, small_data, "labels").collect()
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.93 * len(labels)
    assert -1 not in retained_ids


def test_keeps_one_document_per_near_duplicate_component(stages):
    component_ids = {
        component
        for _, component in reference_near_duplicate_components(
            get_docs_with_ids(stages[1])
        ).values()
    }
    assert sorted(row.doc_id for row in stages[2] if row.doc_id is not None) == sorted(
        component_ids
    )
    assert len(stages[2]) < len(stages[1])


def test_removes_duplicate_substrings(stages):
    expected = reference_remove_earlier_strings(get_docs_with_ids(stages[2]), 50)
    texts = {
        (doc_id, kept_bytes.decode(errors="ignore"))
        for doc_id, (kept_bytes, _) in expected.items()
        if kept_bytes
    }
    assert get_docs_with_ids(stages[3]) == texts != get_docs_with_ids(stages[2])
    assert all(row.n_chars == len(row.text) for row in stages[3])


def test_mixing_samples_each_row_at_most_twice(stages):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in stages[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert set(stages[4]) <= set(stages[3]) and max(Counter(stages[4]).values()) == 2
    assert preserves_conflicting_columns(stages[4])


def test_encodes_every_row_including_duplicates(stages):
    assert Counter(row.doc_id for row in stages[5]) == Counter(
        row.doc_id for row in stages[4]
    )
    assert all(row.round_trip and row.n_tokens for row in stages[5])


def test_empty_corpus_returns_no_rows(spark, small_data, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
