"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves its input columns,
including extra ones. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.corpus import checkpoint_pass
from nightledger.llm.mixing import mix_sources
from nightledger.llm.near_duplicates import drop_near_duplicates
from nightledger.llm.queries import (
    QUALITY_THRESHOLD,
    quality_classifier,
    read_table,
    standard_mix,
    standard_vocabulary,
)
from nightledger.llm.suffixes import deduplicate_substrings
from nightledger.llm.tokenizing import encode_documents


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all null and empty texts.

    Only the text is scored, so duplicate rows get the same result and other columns may be null.
    """
    classifier = quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return classifier.accepted(docs, QUALITY_THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate cluster.

    Duplicate rows collapse to one. Rows with a null id or no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Rows with null or empty text or a null id
    are left unchanged, and duplicate rows get the same result.
    """
    return deduplicate_substrings(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its target. Upsampled rows keep their id.

    Null is treated as its own source, null text has zero words, and duplicate rows each count.
    """
    return mix_sources(docs, standard_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ids and verify them by decoding.

    Null and empty texts produce no tokens. The only other column kept is the nullable ``doc_id``.
    """
    return encode_documents(docs, standard_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_pass(stage(spark, docs, sf_dir), name)
    return docs
