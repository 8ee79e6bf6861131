"""Check SentencePiece encoding and decoding against the SentencePiece library."""

import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from nightledger.llm import queries
from nightledger.llm.lattice import (
    find_best_boundary_offsets,
    split_into_chunks,
    encode_texts,
    build_transfer_matrix,
)
from nightledger.llm.pieces import load_vocabulary
from nightledger.llm.tokenizing import decode_tokens, encode_documents
from nightledger.operators.rows import create_small_df
from tests.llm.support import documents, with_conflicting_columns

FRAGMENTS = [" ", " " * 19, "a" * 21, "-" * 23, "the", "ation", "er", *"\né梦𐍈1▁"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def byte_pairs():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    return load_vocabulary(path), SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def unigram(byte_pairs, tmp_path_factory):
    """Build a unigram model from the BPE pieces, with random scores and whitespace collapsing."""
    rng = random.Random(0)
    model = ModelProto.FromString(byte_pairs[1].serialized_model_proto())
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]
    for piece in model.pieces[3:]:
        piece.score = -rng.randint(64, 640) / 64
    path = str(tmp_path_factory.mktemp("model") / "unigram.model")
    Path(path).write_bytes(model.SerializeToString())
    return load_vocabulary(path), SentencePieceProcessor(model_file=path)


def encode_in_chunks(vocabulary, text, chunk_size):
    chunks = list(
        split_into_chunks(
            vocabulary, vocabulary.normalise(pa.array([text]))[0].as_py(), chunk_size
        )
    )
    offsets = find_best_boundary_offsets(
        [build_transfer_matrix(vocabulary, c) for c in chunks], vocabulary.longest
    )
    segments = [
        c.text[c.start + a : c.stop + b]
        for c, a, b in zip(chunks, offsets, offsets[1:])
    ]
    return encode_texts(vocabulary, pa.array(segments)).flatten().to_pylist()


@settings(deadline=None, max_examples=150)
@given(TEXTS, st.sampled_from([16, 17, 45, 1000]))
def test_chunked_bpe_matches_sentencepiece_for_any_chunk_size(
    byte_pairs, text, chunk_size
):
    vocabulary, processor = byte_pairs
    assert encode_in_chunks(vocabulary, text, chunk_size) == processor.encode(text)


@settings(deadline=None, max_examples=100)
@given(TEXTS, st.sampled_from([16, 45]))
def test_chunked_unigram_encoding_finds_optimal_path(unigram, text, chunk_size):
    vocabulary, processor = unigram
    token_ids = encode_in_chunks(vocabulary, text, chunk_size)
    expected = processor.encode(text)
    assert sum(map(processor.get_score, token_ids)) == sum(
        map(processor.get_score, expected)
    )
    assert encode_in_chunks(vocabulary, text, 10_000) == expected


def test_encodes_edge_cases_with_and_without_chunking(large_spark, byte_pairs):
    vocabulary, processor = byte_pairs
    long_text = "Unbelievably  many\twords, 梦 and 𐍈. " * 20
    rows = [
        (1, long_text),
        (1, long_text),
        (1, long_text[::-1]),
        (None, long_text),
        (None, " a"),
        (2, None),
        (3, ""),
    ]
    rows += [
        (4, "a" * 700),
        (5, " " * 200),
        (6, "x▁y"),
        (7, f"{long_text}▁"),
        (8, "<s> <0x41>"),
    ]
    docs = with_conflicting_columns(documents(large_spark, rows))
    encoded_df = encode_documents(docs, vocabulary, chunk_letters=50)
    result = encoded_df.withColumn(
        "text", decode_tokens("token_ids", vocabulary)
    ).collect()
    assert all(row.n_tokens == len(row.token_ids) for row in result)
    assert Counter(
        (r.doc_id, tuple(r.token_ids), r.text, r.round_trip) for r in result
    ) == Counter(
        (doc_id, tuple(processor.encode(text)), text.replace("▁", " "), "▁" not in text)
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    )


def test_large_document_is_not_truncated(spark, byte_pairs, sample_texts):
    vocabulary, processor = byte_pairs
    long_text = "\n".join(text for _, text in sample_texts[:400])
    row = encode_documents(documents(spark, [(1, long_text)]), vocabulary).first()
    assert row.token_ids == processor.encode(long_text) and row.round_trip


def test_invalid_utf8_is_encoded_but_does_not_round_trip(spark, byte_pairs):
    # The bytes are deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS string) AS text")
    row = encode_documents(docs, byte_pairs[0]).first()
    assert row.token_ids == byte_pairs[1].encode("a\ufffd") and not row.round_trip


def test_decodes_null_special_and_invalid_token_ids(spark, byte_pairs):
    vocabulary, processor = byte_pairs
    rows = [
        (None,),
        ([],),
        ([1, *processor.encode("hi"), 2],),
        ([3 + 0xE2],),
        ([-1, None, 10**6],),
    ]
    result = (
        create_small_df(spark, rows, "ids array<int>")
        .select(decode_tokens("ids", vocabulary))
        .collect()
    )
    assert [row[0] for row in result][:4] == [None, "", "hi", "\ufffd"]
    assert result[4][0].split() == ["⁇"] * 3


def test_empty_input_returns_no_rows(spark, byte_pairs):
    assert encode_documents(documents(spark, []), byte_pairs[0]).collect() == []


def test_encoding_query_matches_sentencepiece(
    spark, medium_data, byte_pairs, sample_texts
):
    result = queries.piece_encoding(spark, medium_data).collect()
    assert {row.doc_id: (row.token_ids, row.round_trip) for row in result} == {
        doc_id: (byte_pairs[1].encode(text), True) for doc_id, text in sample_texts
    }
