"""SentencePiece encoding and decoding, with large documents split across tasks."""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nightledger.llm.arrays import struct_array
from nightledger.llm.corpus import checkpoint_pass
from nightledger.llm.lattice import (
    Chunk,
    find_best_boundary_offsets,
    split_into_chunks,
    encode_texts,
    build_transfer_matrix,
)
from nightledger.llm.pieces import Vocabulary
from nightledger.llm.texts import make_text_udf, iter_text_batches

_ENCODED_SCHEMA = "token_ids array<int>, round_trip boolean"
_CHUNK_SCHEMA = "row long, doc_id long, number long, text string, start long, stop long, intact boolean"
# Larger batches benefit more from repeated words, but use more memory.
_MAX_BATCH_BYTES = 2 << 20
_CHUNKS_PER_BATCH = 256


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, chunk_letters: int = 32_768
) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    The token ids match SentencePiece's output for the whole ``text``, without BOS or EOS tokens.
    ``round_trip`` indicates whether decoding them reproduces the text. It is false when the model
    normalises or lacks a character, for the whitespace marker U+2581, and for invalid UTF-8,
    which is read as U+FFFD.

    Texts of at least ``2 * chunk_letters`` bytes are split into chunks and distributed across
    tasks, with identical results. Null and empty texts have no tokens. ``doc_id`` is only passed
    through, so it may be null or duplicated. Other columns are ignored, and empty input returns
    no rows.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    is_large = F.octet_length("text") >= 2 * chunk_letters
    encoded = _encode_whole(texts.where(~is_large), vocabulary).unionByName(
        _encode_by_chunks(texts.where(is_large), vocabulary, chunk_letters)
    )
    with_counts = encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))
    return with_counts.select("doc_id", "n_tokens", "token_ids", "round_trip")


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control tokens produce no output. Null or out-of-range ids decode to the model's unknown-token
    marker, and invalid UTF-8 bytes decode to U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.restore(vocabulary.spell(ids))

    decoded = F.arrow_udf(decode, "binary")(token_ids)
    return F.when(F.isnotnull(token_ids), F.make_valid_utf8(decoded.cast("string")))


def _encode_whole(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode single-chunk texts directly, since they have no chunk boundaries to resolve.

    Token ids use more memory than their text, so each batch is yielded as soon as it is encoded.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[rows]
                for rows in iter_text_batches(batch["text"], _MAX_BATCH_BYTES)
            ):
                ids = encode_texts(vocabulary, vocabulary.normalise(sub_batch["text"]))
                round_trip = _is_round_trip(
                    vocabulary.restore(vocabulary.spell(ids)), sub_batch
                )
                columns = {
                    "doc_id": sub_batch["doc_id"],
                    "token_ids": ids,
                    "round_trip": round_trip,
                }
                yield pa.record_batch(columns)

    return _sanitize_utf8(texts).mapInArrow(encode, f"doc_id long, {_ENCODED_SCHEMA}")


def _encode_by_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_size: int
) -> DataFrame:
    """Encode large documents by processing their chunks in parallel.

    Only a document's small transfer matrices and its final token ids are gathered in one task.
    """
    max_piece_length = vocabulary.longest

    def build_matrices(*columns: pa.Array) -> pa.Array:
        chunks = map(Chunk, *(column.to_pylist() for column in columns))
        matrices = [build_transfer_matrix(vocabulary, chunk) for chunk in chunks]
        return pa.array(
            matrices, pa.map_(pa.int64(), pa.map_(pa.int64(), pa.float64()))
        )

    def resolve_boundaries(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("number")
        offsets = find_best_boundary_offsets(
            chunks["matrix"].to_pylist(maps_as_pydicts="strict"), max_piece_length
        )
        with_skip = chunks.select(["row", "number"]).append_column(
            "skip", [offsets[:-1]]
        )
        return with_skip.append_column("overhang", [offsets[1:]])

    def encode_chunks(column: pa.Array) -> pa.Array:
        ids = encode_texts(vocabulary, column)
        round_trip = pc.equal(vocabulary.spell(ids), column.cast(pa.binary()))
        return struct_array(token_ids=ids, round_trip=round_trip)

    chunks = _materialize_chunks(texts, vocabulary, chunk_size)
    matrix = make_text_udf(build_matrices, "map<long, map<long, double>>")(
        "text", "start", "stop"
    )
    matrices = chunks.select("row", "number", matrix.alias("matrix"))
    boundaries = matrices.groupBy("row").applyInArrow(
        resolve_boundaries, "row long, number long, skip long, overhang long"
    )
    aligned_text = F.expr(
        "substring(text, start + skip + 1, stop + overhang - start - skip)"
    )
    encoded_chunks = chunks.join(
        checkpoint_pass(boundaries, "cuts"), ["row", "number"]
    ).withColumn(
        "result",
        make_text_udf(encode_chunks, _ENCODED_SCHEMA, _MAX_BATCH_BYTES)(aligned_text),
    )
    encoded_docs = encoded_chunks.groupBy("row", "doc_id").agg(
        F.expr("sort_array(collect_list(struct(number, result.token_ids))) AS parts"),
        F.expr("bool_and(intact AND result.round_trip) AS round_trip"),
    )
    return encoded_docs.selectExpr(
        "doc_id", "flatten(parts.token_ids) AS token_ids", "round_trip"
    )


def _materialize_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_size: int
) -> DataFrame:
    """Split the normalised texts into chunks, then repartition and checkpoint them.

    ``intact`` indicates whether the text's normalisation is reversible.
    """

    def iter_chunk_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        normalised = vocabulary.normalise(batch["text"])
        round_trip = _is_round_trip(vocabulary.restore(normalised), batch)
        for row_id, doc_id, text, is_lossless in zip(
            batch["row"], batch["doc_id"], normalised, round_trip
        ):
            for chunk_idx, chunk in enumerate(
                split_into_chunks(vocabulary, text.as_py(), chunk_size)
            ):
                yield row_id.as_py(), doc_id.as_py(), chunk_idx, *chunk, is_lossless.as_py()

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_chunk_rows(batch))
        for row_batch in batched(rows, _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(row_batch, row_type))

    row_type = to_arrow_type(StructType.fromDDL(_CHUNK_SCHEMA))
    with_row_ids = _sanitize_utf8(texts).withColumn(
        "row", F.monotonically_increasing_id()
    )
    chunks = checkpoint_pass(with_row_ids, "giants").mapInArrow(
        split_documents, _CHUNK_SCHEMA
    )
    return checkpoint_pass(chunks.repartition("row", "number"), "chunks")


def _sanitize_utf8(texts: DataFrame) -> DataFrame:
    return texts.withColumns(
        {"text": F.make_valid_utf8("text"), "valid": F.is_valid_utf8("text")}
    )


def _is_round_trip(restored: pa.Array, batch: pa.RecordBatch) -> pa.Array:
    return pc.and_(pc.equal(restored, batch["text"].cast(pa.binary())), batch["valid"])
