"""Predefined queries over the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.mixing import (
    assign_cyclic_weights,
    plan_mix,
    with_copy_counts,
    word_count,
)
from nightledger.llm.near_duplicates import near_duplicate_groups
from nightledger.llm.neighbours import quantise, top_inner_products
from nightledger.llm.pieces import Vocabulary, load_vocabulary
from nightledger.llm.quality import QualityClassifier
from nightledger.llm.recompression import remove_repeated_passages
from nightledger.llm.suffixes import remove_earlier_strings
from nightledger.llm.tokenizing import encode_documents
from nightledger.llm.toxicity import fit_toxicity
from nightledger.llm.urls import Rule, filter_urls
from nightledger.storage.scratch import materialize

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
PIECE_MODEL = "piece_bpe_32k.model"

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Keywords for gambling, drug-selling, adult and spam sites. Any match labels a page as spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "adult",
    "porn",
    "spam",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 75% similarity of five-word shingles."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select("vec_id", quantise("embedding").alias("vector"))
    return top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity using a lexicon trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, 5)
    scorer = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _score_documents(docs, scorer.score("text"), is_holdout, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality using a classifier trained with 25% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    classifier = quality_classifier(docs, read_table(spark, data_dir, "labels"))
    return _score_documents(
        docs, classifier.score("text"), _is_quality_holdout(), QUALITY_THRESHOLD
    )


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train the classifier used by ``quality_scores``."""
    return QualityClassifier.fit(docs, labels.filter(~_is_quality_holdout()))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_RULES``, falling back to the spam rate of its path template."""
    is_spam = F.lower("html").rlike(rf"(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    pages_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", is_spam.alias("is_spam")
    )
    verdicts_df = filter_urls(pages_df, F.col("is_spam"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    docs = read_table(spark, data_dir, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    return with_copy_counts(sizes_df, standard_mix(sizes_df, F.col("size"))).selectExpr(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        "size * mix.copies AS taken",
        "source",
        "mix.copies",
    )


def standard_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a mix of 150% of all words, with cyclic weights 3, 1, 2 and each source capped at 2x."""
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    return plan_mix(docs, weights, total_share=1.5, max_repeats=2.0, size=size)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 35-word passages that occur more than once."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def earlier_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in earlier documents."""
    cleaned_df = remove_earlier_strings(
        read_table(spark, data_dir, "documents"), min_length=50
    )
    return cleaned_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether its text round-trips."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), standard_vocabulary()
    )


def standard_vocabulary(model_dir: str | None = None) -> Vocabulary:
    """Load ``PIECE_MODEL`` from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _is_quality_holdout() -> Column:
    return _in_fold(2, 4)


def _score_documents(
    docs: DataFrame, score: Column, is_holdout: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
